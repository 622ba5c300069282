"""Deterministic range partitioning by id.

Spark's built-in range partitioning resamples on every run, so the files from a sorted write differ
between runs and clusters. This module samples by row hash, so boundaries depend only on the data.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Samples per range. This many keeps range sizes balanced to within about 20 percent.
_MARKS_PER_RANGE = 24
_MOST_RANGES = 100_000
_ROW_BYTES = 64


def sort_position(key: str, *spread_by: str) -> Column:
    """Build a sort key that orders rows by bigint id, nulls first, and then by hash.

    Rows with the same id but different `spread_by` values may fall into different ranges, so a hot
    key does not produce an oversized range.
    """
    return F.struct(F.col(key).alias("id"), F.xxhash64(key, *spread_by).alias("hash"))


def sample_range_boundaries(
    rows: DataFrame, position: Column, n_bytes: Column, range_bytes: int
) -> list[dict]:
    """Return the lower bound of every range except the first, targeting `range_bytes` per range.

    Rows are sampled with probability proportional to their size. Input that would need more than
    100,000 ranges gets larger ranges instead, which bounds the sample collected to the driver.
    """
    uniform = F.shiftrightunsigned(position["hash"], 11) / float(1 << 53)
    samples = (
        rows.select(
            position.alias("position"),
            (uniform / (n_bytes + _ROW_BYTES)).alias("priority"),
        )
        .filter(F.col("priority") < _MARKS_PER_RANGE / range_bytes)
        .orderBy("priority", "position")
        .limit(_MARKS_PER_RANGE * _MOST_RANGES)
    )
    distinct_samples = (
        samples.select("position.*").toArrow().group_by(["id", "hash"]).aggregate([])
    )
    sort_keys = [(name, "ascending") for name in distinct_samples.column_names]
    sorted_samples = distinct_samples.sort_by(sort_keys, null_placement="at_start")
    return sorted_samples[_MARKS_PER_RANGE::_MARKS_PER_RANGE].to_pylist()


def _range_number(position: Column, starts: list[dict]) -> Column:
    """Count the boundaries in `starts` at or below `position`, using binary search."""
    steps = F.array(
        *(F.lit(1 << bit) for bit in range(len(starts).bit_length(), -1, -1))
    )
    boundaries = F.from_json(
        F.lit(json.dumps(starts)), "array<struct<id: bigint, hash: bigint>>"
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(boundaries, index + step) <= position
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def sort_into_ranges(
    rows: DataFrame, position: Column, starts: list[dict], *ties: str | Column
) -> DataFrame:
    """Add `range_no`, repartition to one range per partition, and sort by position, then `ties`."""
    numbered = rows.withColumn("range_no", _range_number(position, starts))
    partitioned = numbered.repartitionById(len(starts) + 1, "range_no")
    return partitioned.sortWithinPartitions(position["id"], position["hash"], *ties)
