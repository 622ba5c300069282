"""Skew-tolerant aggregations and joins, for data where one key may hold a third of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefsmith.runtime.session import SHUFFLE_PARTITIONS

_SALTS_PER_PARTITION = 4


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str | Column,
    aggregates: Sequence[Column] = (),
    then: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add per-group `aggregates` to each row, like a window function but tolerant of skew.

    Rows are salted by `spread_by`. Groups are pre-aggregated and each result is replicated only
    to the salts present in that group, so a hot key is spread across all tasks while a rare key
    costs one row. `then` may filter or extend the aggregated DataFrame. Rows whose group it filters
    out are dropped, as are rows with a null key.
    """
    n_salts = _SALTS_PER_PARTITION * int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)).cast("int")
    )
    groups = salted.groupBy(key).agg(F.collect_set("salt").alias("salt"), *aggregates)
    return salted.join(
        then(groups).withColumn("salt", F.explode("salt")), [key, "salt"]
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str | Column
) -> DataFrame:
    """Left-join a skewed `df` to a `lookup_df` with one row per key. Both sides may be large."""
    return with_group_aggregates(
        df, key, spread_by, then=lambda groups: groups.join(lookup_df, key, "left")
    )
