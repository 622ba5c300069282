"""A Parquet table with atomic batch appends and upserts.

Each write goes to a numbered subfolder and is committed once Spark adds the success marker. A job
that fails midway therefore leaves the table unchanged, and writes with a batch id are idempotent.
Concurrent writers are not supported.

The cost of a batch does not scale with table history. Every 16 batches are compacted into a
snapshot, every 16 snapshots into a larger one, and so on, so write amplification is logarithmic.
Live folders are derived from the batch count rather than from a directory listing. Large
snapshots are bucketed by key hash, and a lookup reads only the buckets for the requested keys.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from briefsmith.runtime import filesystem, frames
from briefsmith.runtime.bounded import broadcast_if_small

SMALL_TABLE_BYTES = 64 << 20

_MAX_BUCKETS = 1 << 16
_LAST_BATCH_ID_PATTERN = r"-([0-9]+)/(?:n_buckets=[0-9]+/key_bucket=[0-9]+/)?[^/]*\z"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table at `path`, stored as a sequence of batches.

    Without a `key`, batches are appended. With one, they are upserted: a batch's rows for a key
    replace all earlier rows for that key. Key columns must not be null. Folders superseded by a
    snapshot are left in place, and their `_SUCCESS` markers must not be deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    compact_after: int = 16
    bucket_bytes: int = 8 << 20

    def next_batch(self) -> int:
        """Return the next 0-based batch id, using binary search since ids are contiguous."""

        def is_missing(batch_id: int) -> bool:
            return not self._is_finished(self._folder(batch_id, batch_id + 1))

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=is_missing)

    def write(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Write `df` as batch `batch_id` (default: the next). Return False if already committed."""
        next_batch_id = self.next_batch()
        batch_id = next_batch_id if batch_id is None else batch_id
        for current_id in range(next_batch_id, batch_id + 1):
            batch_df = df if current_id == batch_id else df.limit(0)
            self._write(batch_df, self._folder(current_id, current_id + 1))
            self._compact(current_id + 1)
        return batch_id >= next_batch_id

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before the batch with id `before`."""
        end = self.next_batch() if before is None else min(before, self.next_batch())
        return self._latest([[folder] for folder in self._live_folders(0, end)])

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `keys`.

        Large tables are filtered during the scan, so a small update does not shuffle them.
        """
        keys = keys.select(*self.key).to(self._scan([]).select(*self.key).schema)
        paths = self._paths_for(keys, self._live_folders(0, self.next_batch()))
        if filesystem.size_in_bytes(self.spark, sum(paths, [])) > SMALL_TABLE_BYTES:
            keys = broadcast_if_small(keys.distinct())
        return self._latest(paths, keys)

    def _folder(self, start: int, end: int) -> str:
        prefix = "batch" if end - start == 1 else f"snapshot-{start:010d}"
        return filesystem.join(self.path, f"{prefix}-{end - 1:010d}")

    def _is_finished(self, folder: str) -> bool:
        return filesystem.is_write_complete(self.spark, folder)

    def _snapshot_sizes(self, end: int) -> list[int]:
        """Return the possible batch counts of a snapshot ending at `end`, largest first."""
        sizes = (self.compact_after**level for level in range(end.bit_length(), 0, -1))
        return [size for size in sizes if end % size == 0]

    def _live_folders(self, start: int, end: int) -> list[str]:
        folders = []
        while end > start:
            sizes = self._snapshot_sizes(end)
            size = next(
                (n for n in sizes if self._is_finished(self._folder(end - n, end))), 1
            )
            folders.insert(0, self._folder(end - size, end))
            end -= size
        return folders

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(n_buckets))

    def _paths_for(self, keys: DataFrame, folders: list[str]) -> list[list[str]]:
        """Return the paths to scan for each folder, pruning buckets that cannot contain `keys`."""
        layouts = [
            filesystem.names(self.spark, folder, "n_buckets=*") for folder in folders
        ]
        hashes = keys.select(self._bucket(_MAX_BUCKETS)).distinct()
        hash_rows = hashes.collect() if any(layouts) else []

        def get_bucket_paths(folder: str, layout: str) -> list[str]:
            buckets = sorted(
                {key_hash % int(layout.partition("=")[2]) for (key_hash,) in hash_rows}
            )
            paths = (
                filesystem.join(folder, layout, f"key_bucket={bucket}")
                for bucket in buckets
            )
            return [path for path in paths if filesystem.exists(self.spark, path)]

        return [
            get_bucket_paths(folder, *layout) if layout else [folder]
            for folder, layout in zip(folders, layouts)
        ]

    def _compact(self, end: int) -> None:
        if not (sizes := self._snapshot_sizes(end)):
            return
        folders = self._live_folders(end - sizes[0], end)
        target = self._folder(end - sizes[0], end)
        df = self._latest([[folder] for folder in folders])
        n_full_buckets = (
            filesystem.size_in_bytes(self.spark, folders) // self.bucket_bytes
        )
        if not (self.key and n_full_buckets):
            self._write(df.hint("rebalance"), target)
            return
        n_buckets = min(1 << n_full_buckets.bit_length(), _MAX_BUCKETS)
        partition_cols = {
            "n_buckets": F.lit(n_buckets),
            "key_bucket": self._bucket(n_buckets),
        }
        self._write(
            df.withColumns(partition_cols).hint("rebalance", "key_bucket"),
            target,
            *partition_cols,
        )

    @staticmethod
    def _write(df: DataFrame, folder: str, *partition_by: str) -> None:
        writer = df.write.mode("overwrite").options(**filesystem.SUCCESS_MARKER_OPTIONS)
        writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        ).parquet(folder)

    def _latest(
        self, paths: list[list[str]], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest rows per key (all if unkeyed) from per-folder `paths`, oldest first."""
        key_cols = list(self.key)
        delta_paths = sum(paths[1:], [])
        if not key_cols or not delta_paths:
            return self._scan(sum(paths, []), keys)
        # The oldest folder holds most of the data, so it is only anti-joined with the updated keys.
        base_df = self._scan(paths[0], keys)
        batch_id = F.regexp_extract(
            "_metadata.file_path", _LAST_BATCH_ID_PATTERN, 1
        ).alias("_batch")
        delta_df = self._scan(delta_paths, keys, batch_id)
        latest_batches = delta_df.groupBy(*key_cols).agg(
            F.max("_batch").alias("_batch")
        )
        upserts = delta_df.join(
            latest_batches, [*key_cols, "_batch"], "left_semi"
        ).select(*base_df.columns)
        return (
            base_df.join(latest_batches, key_cols, "left_anti")
            .select(*base_df.columns)
            .union(upserts)
        )

    def _scan(
        self, paths: list[str], keys: DataFrame | None = None, *extra_cols: Column
    ) -> DataFrame:
        if not paths:
            return frames.empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*map(filesystem.literal, paths)).select("*", *extra_cols)
        if keys is None:
            return df
        return df.join(keys, keys.columns, "left_semi").select(*df.columns)
