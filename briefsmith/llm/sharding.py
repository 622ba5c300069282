"""Size-bounded sharding using extendible hashing.

All rows start in one bucket. A bucket over the size limit splits in two on the next bit of the row
hash without affecting other buckets, so a shard is identified by a hash prefix and stays stable
when data is added elsewhere. A directory indexed by the leading bits maps each hash to its shard.

The directory is paged so that one deep bucket does not double its size: a slot points to either a
shard or a page indexed by the next bits. Sizes are aggregated per slot, in one pass per level.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.errors import TooManyRowsError
from briefsmith.llm.columns import long_array, utf8
from briefsmith.llm.storage import stored
from briefsmith.runtime import filesystem, frames

SHARD_BYTES = 32 << 20
MOST_SLOTS = 1 << 23

# A row hash has 62 bits. The high bits come from the key, the low bits from the ID and text.
_HASH_BITS, _KEY_BITS = 62, 40
_LEAST_PAGE_BITS = 4
_SHARDS = "shard int, prefix string, n_rows bigint, n_bytes bigint, oversized boolean"


class Shard(NamedTuple):
    """A leaf bucket. `prefix` holds its leading hash bits as a string of 0s and 1s."""

    number: int
    prefix: str
    n_rows: int
    n_bytes: int
    oversized: bool


class _Level(NamedTuple):
    """Concatenated pages of `2 ** bits` slots. A slot holds a shard number or a next-level `~page`."""

    bits: int
    slots: np.ndarray


def row_hash(key: str) -> Column:
    """Build a hash that co-locates rows with the same key, unless they alone overflow a shard."""
    text_bits = _HASH_BITS - _KEY_BITS
    key_hash = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(key), 64 - _KEY_BITS), text_bits
    )
    return key_hash + F.shiftrightunsigned(F.xxhash64("doc_id", utf8()), 64 - text_bits)


def _with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _slot_number(page: Column, hash_col: Column, depth: int, bits: int) -> Column:
    slot_in_page = F.shiftright(hash_col, _HASH_BITS - depth - bits).bitwiseAND(
        (1 << bits) - 1
    )
    return F.shiftleft(page, bits) + slot_in_page


def _lookup_slot(levels: list[_Level], hash_col: Column) -> Column:
    """Resolve a hash to a shard number, or to a `~page` in the level not yet built."""
    entry, depth = F.lit(~0).cast("bigint"), 0
    for level in levels:

        def descend(current: Column) -> Column:
            slot = _slot_number(
                F.bitwise_not(current), hash_col, depth, level.bits
            ).cast("int")
            return F.when(current >= 0, current).otherwise(
                F.get(long_array(level.slots), slot)
            )

        entry = _with_value(entry, descend)
        depth += level.bits
    return entry


@dataclass(frozen=True)
class ShardDirectory:
    """A table's shards and the mapping from rows to shards."""

    key: str
    levels: list[_Level]
    shards: list[Shard]

    def shard(self) -> Column:
        """Look up each row's shard number without a join."""
        shard_number = _with_value(
            row_hash(self.key), lambda hash_col: _lookup_slot(self.levels, hash_col)
        )
        return shard_number.cast("int")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per shard, including empty shards."""
        return spark.createDataFrame(list(map(tuple, self.shards)), _SHARDS)


class _SlotTotals:
    """Cumulative slot statistics for one level, used to split slot ranges into buckets."""

    def __init__(self, df: DataFrame, n_slots: int, max_bytes: int):
        totals = df.groupBy("slot").agg(
            F.count("*").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
            F.when(F.min("hash") < F.max("hash"), 2).otherwise(1).alias("n_hashes"),
        )
        table = totals.toArrow()
        self._limit = max_bytes
        self._running = np.zeros((n_slots + 1, 3), np.int64)
        self._running[table["slot"].to_numpy() + 1] = np.column_stack(table.columns[1:])
        np.cumsum(self._running, axis=0, out=self._running)

    def buckets(self, prefix: str, start: int, end: int) -> Iterator[tuple]:
        """Recursively bisect an oversized range, yielding (prefix, slots, n_rows, n_bytes, must_split)."""
        n_rows, n_bytes, n_hashes = (self._running[end] - self._running[start]).tolist()
        must_split = n_bytes > self._limit and n_hashes > 1
        if must_split and end - start > 1:
            middle = (start + end) // 2
            yield from self.buckets(prefix + "0", start, middle)
            yield from self.buckets(prefix + "1", middle, end)
        else:
            yield prefix, slice(start, end), n_rows, n_bytes, must_split


def plan_shards(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> ShardDirectory:
    """Split buckets until each holds at most `shard_bytes` of UTF-8 text.

    Null text counts as zero bytes, and null is a valid key. Rows with identical hashes cannot be
    split: a single text, or the duplicates of a single row, exceeding the limit gets a dedicated
    shard marked `oversized`. Empty input produces one empty shard.

    The directory grows with the shard count, not the row count. Raises TooManyRowsError if it would
    exceed `MOST_SLOTS` (enough for a million shards); increase `shard_bytes` in that case.
    """
    n_bytes = F.octet_length(utf8()).cast("bigint")
    row_sizes = stored(
        docs.select(row_hash(key).alias("hash"), n_bytes.alias("n_bytes"))
    )
    levels, shards, depth = [], [], 0
    pages = {"": row_sizes.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]}
    while pages:
        required_bits = (max(pages.values()) // shard_bytes).bit_length() + 1
        bits = min(max(required_bits, _LEAST_PAGE_BITS), _HASH_BITS - depth)
        n_slots = len(pages) << bits
        if n_slots + sum(len(level.slots) for level in levels) > MOST_SLOTS:
            raise TooManyRowsError(f"Shards of {shard_bytes:,} bytes would be too many")
        paged = row_sizes.withColumn(
            "page", F.bitwise_not(_lookup_slot(levels, F.col("hash")))
        )
        slot = _slot_number(F.col("page"), F.col("hash"), depth, bits)
        totals = _SlotTotals(
            paged.filter("page >= 0").withColumn("slot", slot), n_slots, shard_bytes
        )
        slots = np.empty(n_slots, np.int64)
        next_pages = {}
        for page, page_prefix in enumerate(pages):
            buckets = totals.buckets(page_prefix, page << bits, (page + 1) << bits)
            for prefix, slot_range, n_rows, size, must_split in buckets:
                slots[slot_range] = ~len(next_pages) if must_split else len(shards)
                if must_split:
                    next_pages[prefix] = size
                else:
                    shards.append(
                        Shard(len(shards), prefix, n_rows, size, size > shard_bytes)
                    )
        levels.append(_Level(bits, slots))
        pages, depth = next_pages, depth + bits
    return ShardDirectory(key, levels, shards)


def write_shards(
    docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Write every row to `path/rows/shard=N` and the list of shards to `path/directory`.

    Returns both tables as written. Rows keep all their columns and gain `shard`; they are shuffled
    once, with one task per shard. Fails if shards already exist at `path`. See `plan_shards` for
    the handling of nulls, duplicate rows, empty input and oversized texts.
    """
    directory = plan_shards(docs, shard_bytes, key)
    sharded = docs.withColumn("shard", directory.shard())
    partitioned = sharded.repartitionById(len(directory.shards), "shard")
    saved_df = frames.save(
        partitioned, filesystem.join(path, "rows"), ["shard"], mode="error"
    )
    shards = directory.table(docs.sparkSession)
    return saved_df, frames.save(
        shards, filesystem.join(path, "directory"), mode="error"
    )
