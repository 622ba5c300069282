"""Utilities for running streaming jobs, writing batches exactly once and backfilling from tables."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from briefsmith.runtime import filesystem, frames
from briefsmith.runtime.scratch import create_scratch_folder
from briefsmith.runtime.session import (
    SHUFFLE_PARTITIONS,
    parallelism,
    estimate_task_count,
    with_settings,
)
from briefsmith.sources import tables, text_files
from briefsmith.sources.store import BatchTable

BACKFILL_BATCHES = 3

# There is no watermark, so state is never evicted. RocksDB keeps it on disk and off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark ignores incoming files over a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Each partition costs several file commits per batch, so small ones are not worth the overhead.
_MIN_PARTITION_BYTES = 512 << 10


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a `read` function that loads its output in a given session.

    The checkpoint and state are stored under `path`, so rerunning the job there resumes the stream.
    """

    writer: DataStreamWriter
    path: str
    read: Callable[[SparkSession], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self.writer.option(
            "checkpointLocation", filesystem.join(self.path, "_progress")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, spark: SparkSession | None = None) -> DataFrame:
        """Process all available data, stop the query and return the stored output."""
        self.start(availableNow=True).awaitTermination()
        return self.read(spark or SparkSession.active())


def build_upsert_job(
    aggregated_df: DataFrame, path: str, key: Sequence[str]
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregation into a table by `key`."""
    table = BatchTable(aggregated_df.sparkSession, path, aggregated_df.schema, key)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.write(batch_df, batch_id):
            # The batch was written before a restart, but must still run to update the state store.
            frames.force_evaluation(batch_df)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(writer, path, lambda spark: replace(table, spark=spark).read())


def _read_parquet_stream(
    spark: SparkSession, pattern: str, table: str, files_per_batch: int | None
):
    reader = with_settings(spark, STATE_SETTINGS).readStream.options(
        **_UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(tables.SCHEMAS[table]).parquet(pattern)


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the schema of the named table."""
    return _read_parquet_stream(
        spark, filesystem.literal(folder), table, files_per_batch
    )


def read_line_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream text files from `<root>/<category>/` as rows of `category` and `line`."""
    pattern = filesystem.join(filesystem.literal(root), "*")
    lines_df = (
        with_settings(spark, STATE_SETTINGS)
        .readStream.options(**_UNLIMITED_FILE_AGE_OPTIONS)
        .text(pattern)
    )
    return text_files.with_file_metadata(lines_df).select(
        F.col("folder").alias("category"), "line"
    )


def _split_into_inbox(
    spark: SparkSession, file: str, staging_dir: str, n_parts: int
) -> None:
    """Copy a Parquet file into `staging_dir` as smaller files, unless it is already staged."""
    name_hash = hashlib.sha256(file.rpartition("/")[2].encode()).hexdigest()[:16]
    if not filesystem.is_write_complete(spark, filesystem.join(staging_dir, name_hash)):
        df = spark.read.parquet(filesystem.literal(unquote(file)))
        writer = df.write.mode("overwrite").options(**filesystem.SUCCESS_MARKER_OPTIONS)
        writer = writer.option("maxRecordsPerFile", math.ceil(df.count() / n_parts))
        writer.parquet(filesystem.join(staging_dir, name_hash))


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_factory: Callable[..., StreamJob],
    *job_args,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Run a streaming job over an entire stored table and return the job's output.

    `job_factory` receives the stream, the `output` path and `job_args`. Calling again with the same
    `output` resumes from the checkpoint and picks up new files. A table with enough files is read
    in place; otherwise it is first staged as smaller files. The number of state partitions is
    derived from the estimated batch size.
    """
    output = str(output or create_scratch_folder(spark, "backfill"))
    batch_bytes = tables.table_bytes(spark, data_dir, table) // batches
    n_tasks = estimate_task_count(spark, batch_bytes, _MIN_PARTITION_BYTES)
    files = tables.load(spark, data_dir, table).inputFiles()
    source_pattern = filesystem.literal(tables.table_path(data_dir, table))
    staging_dir = filesystem.join(output, "_inbox")
    if files and (len(files) < batches or filesystem.exists(spark, staging_dir)):
        for file in files:
            _split_into_inbox(spark, file, staging_dir, batches * n_tasks)
        files = list(filesystem.glob_paths(spark, staging_dir, "*/part-*"))
        source_pattern = filesystem.join(filesystem.literal(staging_dir), "*")
    stream_session = with_settings(
        spark, {SHUFFLE_PARTITIONS: str(min(n_tasks, parallelism(spark)))}
    )
    stream_df = _read_parquet_stream(
        stream_session, source_pattern, table, math.ceil(len(files) / batches)
    )
    return job_factory(stream_df, output, *job_args).catch_up(spark)
