"""Exact quartiles, box plots and histograms of text lengths.

All are computed from a frequency table with one row per group and distinct length. The table stays
small because k distinct lengths require at least k * (k - 1) / 2 characters of text in total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

NUM_BINS = 50
IQR_MULTIPLIER = 1.5


def length_counts(
    df: DataFrame, group_cols: Sequence[str], length: Column
) -> DataFrame:
    """Build a frequency table with the row count `n` per `group_cols` and `length`."""
    return df.groupBy(*group_cols, length.alias("length")).agg(F.count("*").alias("n"))


def length_stats(length: Column | str) -> list[Column]:
    """Return aggregate expressions for `avg_len`, `min_len` and `max_len`."""
    return [
        F.avg(length).alias("avg_len"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
    ]


def _aggregate_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts.groupBy(*group_cols, "length").agg(F.sum("n").alias("n"))


def _quantile(fraction: float, window: WindowSpec) -> Column:
    position = (F.col("_size") - 1) * fraction
    lower = F.min(F.when(F.col("_upto") > F.floor(position), F.col("length"))).over(
        window
    )
    upper = F.min(F.when(F.col("_upto") > F.ceil(position), F.col("length"))).over(
        window
    )
    return lower + (upper - lower) * (position - F.floor(position))


def box_stats(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each group of a frequency table.

    Returns the count, mean, interpolated quartiles, whiskers and outlier count. Whiskers extend to
    the most extreme length within 1.5 * IQR of the quartiles, and never end inside the box.
    """
    window = Window.partitionBy(*group_cols)
    length = F.col("length")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = length.between(
        q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return (
        _aggregate_counts(counts, group_cols)
        .withColumns(
            {
                "_upto": F.sum("n").over(window.orderBy(length)),
                "_size": F.sum("n").over(window),
            }
        )
        .withColumns(
            {name: _quantile(fraction, window) for name, fraction in quartiles.items()}
        )
        .groupBy(*group_cols, F.col("_size").alias("n_examples"), *quartiles)
        .agg(
            F.least(F.min(F.when(is_inlier, length)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, length)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
            (F.sum(length * F.col("n")) / F.sum("n")).alias("avg_len"),
        )
    )


def histogram(
    counts: DataFrame, group_cols: Sequence[str], n_bins: int = NUM_BINS
) -> DataFrame:
    """Bin each group of a frequency table into equal-width bins from its min to its max length.

    Empty bins are included, and the last bin includes its upper edge. If all lengths are equal, the
    range is padded by 0.5 on each side.
    """
    window = Window.partitionBy(*group_cols)
    min_length = F.min("length").over(window)
    max_length = F.max("length").over(window)
    # Scale lengths by 2 so that the padded range and bin assignment use only integer arithmetic.
    padding = (min_length == max_length).cast("bigint")
    low = F.col("_low")
    span = F.col("_span")
    bin_index = F.col("bin")
    raw_bin = F.call_function(
        "div", (F.col("length").cast("bigint") * 2 - low) * n_bins, span
    )
    return (
        counts.withColumns(
            {
                "_low": min_length.cast("bigint") * 2 - padding,
                "_span": (max_length - min_length + padding) * 2,
            }
        )
        .groupBy(
            *group_cols,
            low,
            span,
            F.least(raw_bin, F.lit(n_bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.sum("n").alias("n"))
        .groupBy(*group_cols, low, span)
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_filled"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .select(
            *group_cols,
            bin_index,
            ((low + bin_index * span / n_bins) / 2).alias("bin_start"),
            ((low + (bin_index + 1) * span / n_bins) / 2).alias("bin_end"),
            F.zeroifnull(F.try_element_at("_filled", bin_index)).alias("n_examples"),
        )
    )
