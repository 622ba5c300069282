"""Skew-resistant row numbers and running aggregates for groups of any size.

A plain window sends each group to a single task. This module splits each group into blocks of
adjacent ids, runs the window within each block, and merges in the aggregates of preceding blocks,
recursively if there are many blocks. Ids are unique within a group, so no window partition exceeds
about 2**20 rows, regardless of group skew or id distribution.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefsmith.runtime.bounded import broadcast_if_small
from briefsmith.runtime.session import parallelism

BLOCK_BITS = 20
_BLOCKS_PER_CORE = 4


class RunningAggregate(NamedTuple):
    """A running aggregate of `value`: `fold` aggregates rows, `merge` combines partial results."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def _parallel_bits(df: DataFrame) -> int:
    return (_BLOCKS_PER_CORE * parallelism(df.sparkSession)).bit_length()


def id_shifts(df: DataFrame, order_col: str) -> list[int]:
    """Return the bit shift for each block level, based on the range of the ids."""
    min_id, max_id = df.agg(F.min(order_col), F.max(order_col)).first()
    range_bits = 0 if min_id is None else (max_id - min_id).bit_length()
    shifts = [min(max(range_bits - _parallel_bits(df), 0), BLOCK_BITS)]
    while range_bits - sum(shifts) > BLOCK_BITS:
        shifts.append(BLOCK_BITS)
    return shifts


def hash_shifts(df: DataFrame, n_rows: int) -> list[int]:
    """Return the bit shifts for `n_rows` 64-bit hashes, which are uniform and need one level."""
    return [64 - max(_parallel_bits(df), n_rows.bit_length() - BLOCK_BITS)]


def _with_block_id(
    df: DataFrame, group_key: Column, order_col: str, shift: int
) -> DataFrame:
    block_id = F.struct(
        group_key.alias("group"), F.shiftright(order_col, shift).alias("number")
    )
    return df.withColumn("_block", block_id)


def _group_key(group_cols: Sequence[str]) -> Column:
    return F.struct(*group_cols) if group_cols else F.lit(0)


def _carried(
    df: DataFrame, aggs: Mapping[str, RunningAggregate], shifts: Sequence[int]
) -> DataFrame:
    """Return one row per block, with its group's preceding blocks aggregated in `_carried`."""
    partial_aggs = F.struct(
        *(agg.fold(agg.value).alias(name) for name, agg in aggs.items())
    )
    blocks = (
        df.groupBy("_block")
        .agg(partial_aggs.alias("_sums"))
        .select("_block.*", "_sums")
    )
    block_aggs = {
        name: agg._replace(value=F.col("_sums")[name]) for name, agg in aggs.items()
    }
    return _accumulate(blocks, F.col("group"), "number", block_aggs, shifts).select(
        F.struct("group", "number").alias("_block"), F.struct(*aggs).alias("_carried")
    )


def _accumulate(
    df: DataFrame,
    group_key: Column,
    order_col: str,
    aggs: Mapping[str, RunningAggregate],
    shifts: Sequence[int],
) -> DataFrame:
    if not shifts:
        window = Window.partitionBy(group_key).orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: agg.fold(agg.value).over(preceding_window)
                for name, agg in aggs.items()
            }
        )
    blocked_df = _with_block_id(df, group_key, order_col, shifts[0])
    merged_cols = {
        name: agg.merge(F.col("_carried")[name], F.col(name))
        for name, agg in aggs.items()
    }
    return (
        _accumulate(blocked_df, F.col("_block"), order_col, aggs, [])
        .join(_carried(blocked_df, aggs, shifts[1:]), "_block")
        .withColumns(merged_cols)
        .drop("_block", "_carried")
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    aggs: Mapping[str, RunningAggregate],
    shifts: Sequence[int] | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's preceding rows (null if none).

    `order_col` must be a non-null integer column that is unique within each group.
    """
    return _accumulate(
        df, _group_key(group_cols), order_col, aggs, shifts or id_shifts(df, order_col)
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str = "position",
    shifts: Sequence[int] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by the unique integer column `order_col`."""
    counted_df = with_preceding_aggregates(
        df, group_cols, order_col, {output_col: running_sum(F.lit(1))}, shifts
    )
    return counted_df.withColumn(output_col, F.zeroifnull(output_col) + 1)


def limit_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    limit: int | str,
    output_col: str = "position",
) -> DataFrame:
    """Keep and number each group's first rows, ordered by the unique integer column `order_col`.

    `limit` is a row count, or the name of a column in `group_cols` that holds one. Blocks starting
    past the limit are filtered out during the scan, so little more than the result is shuffled.
    """
    row_limit = F.col("_block.group")[limit] if isinstance(limit, str) else F.lit(limit)
    shifts = id_shifts(df, order_col)
    blocked_df = _with_block_id(df, _group_key(group_cols), order_col, shifts[0])
    offset = F.zeroifnull("_carried.n_rows")
    blocks = _carried(blocked_df, {"n_rows": running_sum(F.lit(1))}, shifts[1:]).filter(
        offset < row_limit
    )
    block_window = Window.partitionBy("_block").orderBy(order_col)
    return (
        blocked_df.join(broadcast_if_small(blocks), "_block")
        .withColumn(output_col, offset + F.row_number().over(block_window))
        .filter(F.col(output_col) <= row_limit)
        .drop("_block", "_carried")
    )
