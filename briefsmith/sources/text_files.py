"""Read and write folders of text files as DataFrames with one row per line.

A folder's lines are ordered by file name, then by position in the file. Spark reads files in
input splits, so line numbers can be derived from per-split counts without shuffling the lines.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from briefsmith.runtime import filesystem, frames
from briefsmith.runtime.bounded import broadcast_if_small, collect_bounded
from briefsmith.runtime.running import with_row_number
from briefsmith.runtime.scratch import checkpoint
from briefsmith.runtime.session import parallelism

_LEAST_LINES_PER_FILE = 1 << 14
_MOST_LINES_PER_FILE = 1 << 18
_MAX_EXPANSION_FACTOR = 4
_SCHEMA = (
    "folder string, file_name string, file_size bigint, split_start bigint, line string"
)
_FILE_COLUMNS = ["folder", "file_name"]
_SPLIT_COLUMNS = [*_FILE_COLUMNS, "split_start"]
_CONTINUATION_MARKER = ".continued-"


def _url_decode(name: Column) -> Column:
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def read_lines(
    spark: SparkSession, root: str, folders: Sequence[str], name_pattern: str = "*"
) -> DataFrame:
    """Read each `line` of the matching files with its folder, file and split byte offset."""
    if not folders:
        return frames.empty(spark, _SCHEMA)
    paths = [
        filesystem.literal(filesystem.safe_join(root, folder)) for folder in folders
    ]
    return with_file_metadata(spark.read.text(paths, pathGlobFilter=name_pattern))


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their source file metadata."""
    parent = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return df.select(
        _url_decode(parent).alias("folder"),
        _url_decode(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_leading_files(
    spark: SparkSession, root: str, folders: Sequence[str], n_lines: int, counts: Column
) -> tuple[DataFrame, int]:
    """Read enough files to cover each folder's first `n_lines` lines matching the filter `counts`.

    Files are read in name order: one at first, then in batches sized from the line counts so far
    and capped at a multiple of the bytes already read. The remaining files are never opened.
    Return the matching lines and the total size of the selected files in bytes.
    """

    def read_files(files: Iterable[tuple[str, int]]) -> DataFrame:
        paths = [filesystem.literal(path) for path, _ in files]
        return (
            with_file_metadata(spark.read.text(paths))
            if paths
            else frames.empty(spark, _SCHEMA)
        )

    pending = {
        folder: filesystem.list_data_files(spark, filesystem.safe_join(root, folder))
        for folder in folders
    }
    selected_files = []
    n_found = Counter()
    n_bytes = Counter()
    while pending:
        batches = {}
        for folder, files in pending.items():
            growth_factor = min(
                (n_lines - n_found[folder]) / max(n_found[folder], 1),
                _MAX_EXPANSION_FACTOR,
            )
            cumulative_bytes = list(accumulate(size for _, size in files))
            batches[folder] = files[
                : max(
                    bisect_right(cumulative_bytes, growth_factor * n_bytes[folder]), 1
                )
            ]
            n_bytes[folder] += sum(size for _, size in batches[folder])
            selected_files += batches[folder]
        remaining = {
            folder: files[len(batches[folder]) :] for folder, files in pending.items()
        }
        # Skip counting a folder's final batch, since there are no more files to select.
        if files_to_count := [
            file for folder in batches if remaining[folder] for file in batches[folder]
        ]:
            line_counts = (
                read_files(files_to_count).filter(counts).groupBy("folder").count()
            )
            n_found.update(dict(line_counts.collect()))
        pending = {
            folder: files
            for folder, files in remaining.items()
            if files and n_found[folder] < n_lines
        }
    return read_files(selected_files).filter(counts), n_bytes.total()


def aggregate_splits(
    lines: DataFrame, *aggregates: Column, counts: Column | None = None
) -> DataFrame:
    """Aggregate by input split; `_before` counts the folder's preceding lines matching `counts`."""
    folder_window = Window.partitionBy("folder").orderBy("file_name", "split_start")
    return (
        lines.groupBy(*_SPLIT_COLUMNS)
        .agg(
            (F.count("*") if counts is None else F.count_if(counts)).alias("_lines"),
            *aggregates,
        )
        .withColumn("_before", F.sum("_lines").over(folder_window) - F.col("_lines"))
        .drop("_lines")
    )


def filter_leading_splits(
    lines: DataFrame, n_lines: int, split_stats: DataFrame | None = None
) -> DataFrame:
    """Drop splits that start after a folder's first `n_lines` lines, based on `aggregate_splits`."""
    excess_splits = (split_stats or aggregate_splits(lines)).filter(
        F.col("_before") >= n_lines
    )
    cutoffs = excess_splits.groupBy("folder").agg(
        F.min(F.struct("file_name", "split_start"))
    )
    map_entries = [
        value
        for folder, cutoff in collect_bounded(cutoffs, "folders")
        for value in (
            F.lit(folder),
            F.struct(F.lit(cutoff.file_name), F.lit(cutoff.split_start)),
        )
    ]
    if not map_entries:
        return lines
    cutoff = F.try_element_at(F.create_map(*map_entries), F.col("folder"))
    last_file = cutoff["col1"]
    file_name = F.col("file_name")
    # Keep the first filter separate so Spark can prune whole files without opening them.
    return lines.filter(cutoff.isNull() | (file_name <= last_file)).filter(
        cutoff.isNull()
        | (file_name < last_file)
        | (F.col("split_start") < cutoff["col2"])
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` within each folder.

    `lines` must derive from `read_lines` through filters and projections only. It is checkpointed
    first, since two scans of the same files may produce different input splits.
    """
    checkpointed = checkpoint(lines.withColumn("_row", F.monotonically_increasing_id()))
    split_stats = broadcast_if_small(
        aggregate_splits(checkpointed, F.min("_row").alias("_first"))
    )
    return (
        checkpointed.join(split_stats, _SPLIT_COLUMNS)
        .withColumn("line_no", F.col("_row") - F.col("_first") + F.col("_before") + 1)
        .drop("_row", "_first", "_before")
    )


def strip_continuation_suffix(file_name: Column | str) -> Column:
    """Return the original file name by removing the continuation suffix, if present."""
    return F.regexp_replace(file_name, rf"\Q{_CONTINUATION_MARKER}\E[0-9]{{20}}\z", "")


def _split_oversized_files(lines: DataFrame, max_lines: int) -> DataFrame:
    line_counts = lines.groupBy(*_FILE_COLUMNS).count()
    oversized_files = broadcast_if_small(
        line_counts.filter(F.col("count") > max_lines).drop("count")
    )
    numbered = with_row_number(
        lines.join(oversized_files, _FILE_COLUMNS, "left_semi"),
        _FILE_COLUMNS,
        "line_id",
    )
    part = F.call_function("div", F.col("position") - 1, F.lit(max_lines))
    suffix = F.when(
        part > 0, F.format_string(f"{_CONTINUATION_MARKER}%020d", part)
    ).otherwise("")
    renamed = numbered.withColumn("file_name", F.concat("file_name", suffix)).drop(
        "position"
    )
    return lines.join(oversized_files, _FILE_COLUMNS, "left_anti").unionByName(renamed)


def write_lines(lines: DataFrame, root: str, lines_per_file: int | None = None) -> None:
    """Write text files from a DataFrame of `folder`, `file_name`, unique `line_id` and `line`.

    Tasks write the files directly because Spark's writers do not allow custom file names. Files
    longer than `lines_per_file` (by default sized to balance work across tasks) are split into
    continuation files that can be written in parallel.
    """
    spark, n_lines = lines.sparkSession, lines.count()
    uri = filesystem.to_arrow_uri(spark, root)
    lines_per_task = n_lines // (2 * parallelism(spark))
    max_lines = lines_per_file or min(
        max(lines_per_task, _LEAST_LINES_PER_FILE), _MOST_LINES_PER_FILE
    )
    if n_lines > max_lines:
        lines = _split_oversized_files(lines, max_lines)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (folder, name), file_rows in groupby(rows, itemgetter(0, 1)):
            arrow_fs.create_dir(filesystem.safe_join(base_path, folder))
            with filesystem.new_file(
                arrow_fs, filesystem.safe_join(base_path, folder), name
            ) as stream:
                for *_, line in file_rows:
                    stream.write(line + b"\n")
        yield from ()

    sorted_lines = lines.repartition(*_FILE_COLUMNS).sortWithinPartitions(
        *_FILE_COLUMNS, "line_id"
    )
    encoded = sorted_lines.select(*_FILE_COLUMNS, F.col("line").cast("binary"))
    frames.force_evaluation(encoded.mapInArrow(write_partition, "file_name string"))
