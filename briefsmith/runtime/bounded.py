"""Size-checked collect and broadcast helpers, with join fallbacks for large inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FloatType, StringType, StructType

from briefsmith.errors import TooManyRowsError
from briefsmith.runtime.scratch import checkpoint

# Size limits for collecting to the driver and for broadcast joins, respectively.
MAX_ROWS, MAX_BYTES = 100_000, 128 << 20
MAX_JOIN_ROWS = 1_000_000
MAX_JOIN_BYTES = 64 << 20

_MAX_HOT_KEYS = 250_000


def _size(column: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size in bytes of a scalar, numeric array or struct of those."""
    if isinstance(data_type, StructType):
        return sum(
            (_size(column[field.name], field.dataType) for field in data_type), F.lit(8)
        )
    if isinstance(data_type, StringType):
        return F.zeroifnull(F.octet_length(column).cast("bigint"))
    if isinstance(data_type, ArrayType):
        element_bytes = 4 if isinstance(data_type.elementType, FloatType) else 8
        return F.zeroifnull(F.array_size(column).cast("bigint") * element_bytes)
    return F.lit(8)


def _row_size(df: DataFrame) -> Column:
    return _size(F.struct(*df.columns), df.schema)


def is_small(
    df: DataFrame, max_rows: int = MAX_ROWS, max_bytes: int = MAX_BYTES
) -> bool:
    """Check whether `df` fits the row and byte limits, without fully scanning a large input."""
    row_sizes = df.select(_row_size(df)).take(max_rows + 1)
    return (
        len(row_sizes) <= max_rows and sum(size for (size,) in row_sizes) <= max_bytes
    )


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_ROWS
) -> list[Row]:
    """Collect a small result, such as settings or folder names; raise if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"Expected at most {max_rows:,} {description}")
    return rows


def _fits_broadcast(checkpointed_df: DataFrame, max_rows: int) -> bool:
    n_rows, n_bytes = checkpointed_df.agg(
        F.count("*"), F.zeroifnull(F.sum(_row_size(checkpointed_df)))
    ).first()
    return n_rows <= max_rows and n_bytes <= MAX_JOIN_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_JOIN_ROWS) -> DataFrame:
    """Checkpoint one side of a join and, if small, broadcast it to avoid shuffling the other."""
    df = checkpoint(df)
    return F.broadcast(df) if _fits_broadcast(df, max_rows) else df


def deduplicate_by_key(
    df: DataFrame, key: str, max_rows: int = MAX_JOIN_ROWS
) -> DataFrame:
    """Deduplicate wide rows by `key`. If few keys are duplicated, only their rows are shuffled."""
    key_counts_df = df.groupBy(F.col(key).alias("_repeated")).count()
    duplicate_keys_df = checkpoint(
        key_counts_df.filter("count > 1").select("_repeated")
    )
    if not _fits_broadcast(duplicate_keys_df, max_rows):
        return df.dropDuplicates([key])
    duplicate_keys_df = F.broadcast(duplicate_keys_df)
    is_duplicate = F.col(key).eqNullSafe(F.col("_repeated"))
    deduplicated_df = df.join(
        duplicate_keys_df, is_duplicate, "left_semi"
    ).dropDuplicates([key])
    return df.join(duplicate_keys_df, is_duplicate, "left_anti").union(deduplicated_df)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    weight: str,
    max_rows: int = MAX_JOIN_ROWS,
) -> DataFrame:
    """Inner-join a skewed `df` to a `lookup_df` that has one row per join key.

    The `weight` column of `lookup_df` holds each key's frequency. A small lookup table is broadcast
    in full. Otherwise only its hot keys are broadcast, so the remaining shuffle join is not skewed.
    """
    join_keys = list(join_keys)
    lookup_df = checkpoint(lookup_df)
    if _fits_broadcast(lookup_df, max_rows):
        return df.join(F.broadcast(lookup_df), join_keys)
    # The threshold bounds the hot key count: fewer than n keys can exceed 1/n of the total weight.
    total_weight = lookup_df.agg(F.sum(weight)).first()[0]
    is_hot_key = F.col(weight) > total_weight / min(max_rows, _MAX_HOT_KEYS)
    hot_lookup_df = broadcast_if_small(lookup_df.filter(is_hot_key), max_rows)
    remaining_df = df.join(hot_lookup_df.select(*join_keys), join_keys, "left_anti")
    return df.join(hot_lookup_df, join_keys).unionByName(
        remaining_df.join(lookup_df.filter(~is_hot_key), join_keys)
    )
