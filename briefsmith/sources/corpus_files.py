"""Read and write corpora in the JSON Lines format that fine-tuning tools expect.

Each split is a `<split>.jsonl` folder of `part-*` files, with one JSON object per line
whose only key is `text`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.errors import BadLinesError
from briefsmith.functions.draws import SPLITS
from briefsmith.functions.records import field, with_record
from briefsmith.functions.text import is_blank, null_to_empty
from briefsmith.runtime import filesystem
from briefsmith.runtime.bounded import look_up
from briefsmith.runtime.scratch import checkpoint
from briefsmith.runtime.session import run_concurrently
from briefsmith.sources import text_files

logger = logging.getLogger(__name__)

FOLDER_SUFFIX = ".jsonl"
DATA_PREFIX = "part-"

_NON_HIDDEN_GLOB = "[^_.]*"


def folder_name(split: str) -> str:
    """Return the folder name for a split."""
    return split + FOLDER_SUFFIX


def is_data_file() -> Column:
    """Check that `file_name` is a part file rather than a marker, checksum or leftover file."""
    return F.col("file_name").startswith(DATA_PREFIX)


def write_examples(
    examples: DataFrame, root: str, splits: Sequence[str] = SPLITS
) -> None:
    """Overwrite each split's folder, even for an empty split, and write a success marker."""

    def write_split(split: str) -> None:
        texts = examples.filter(F.col("split") == split).select(
            null_to_empty("text").alias("text")
        )
        writer = texts.write.mode("overwrite").options(
            **filesystem.SUCCESS_MARKER_OPTIONS
        )
        writer.json(filesystem.safe_join(root, folder_name(split)))

    run_concurrently(examples.sparkSession, write_split, splits)


def read_data_lines(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from the part files in `folders` (default: all), warning if a folder has none."""
    if folders is None:
        folders = filesystem.names(spark, root, _NON_HIDDEN_GLOB)
    pattern, data_folders = f"{DATA_PREFIX}*", []
    for folder in folders:
        if any(
            filesystem.glob_paths(spark, filesystem.safe_join(root, folder), pattern)
        ):
            data_folders.append(folder)
        else:
            logger.warning("%s has no part files", filesystem.safe_join(root, folder))
    return text_files.read_lines(spark, root, data_folders, pattern)


def parse(lines: DataFrame) -> DataFrame:
    """Drop blank lines and extract `text`: empty if missing, null if the line is malformed."""
    text = F.when(F.col("record").isNotNull(), null_to_empty(field("text")))
    return (
        with_record(lines.filter(~is_blank("line")))
        .withColumn("text", text)
        .drop("record")
    )


def report_bad_lines(n_bad: int, strict: bool) -> None:
    """Warn about lines that are not JSON objects, or raise `BadLinesError` if `strict`."""
    if n_bad and strict:
        raise BadLinesError(f"{n_bad} lines of the corpus are not JSON objects")
    if n_bad:
        logger.warning(
            "Skipping %d lines of the corpus that are not JSON objects", n_bad
        )


def read_examples(
    spark: SparkSession,
    root: str,
    splits: Sequence[str] | None = SPLITS,
    strict: bool = False,
) -> DataFrame:
    """Read the examples in `splits` (all folders if None) as `split`, `file_name` and `text`.

    Files are validated eagerly, so a strict read fails before any downstream processing.
    """
    folders = None if splits is None else list(map(folder_name, splits))
    parsed = parse(read_data_lines(spark, root, folders))
    report_bad_lines(parsed.filter(F.col("text").isNull()).count(), strict)
    return parsed.filter(F.col("text").isNotNull()).select(
        F.regexp_replace("folder", rf"\Q{FOLDER_SUFFIX}\E\z", "").alias("split"),
        text_files.strip_continuation_suffix("file_name").alias("file_name"),
        "text",
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind, given `folder`, `file_name`, `line_id` and `line` columns.

    Also report each file's first malformed line number and whether its folder has a success marker.
    """
    file_cols = ["folder", "file_name"]
    kind = (
        F.when(field("text").isNotNull(), "good")
        .when(F.col("record").isNotNull(), "no_text")
        .when(is_blank("line"), "blank")
        .otherwise("bad")
    )
    conditions = {
        f"n_{name}": F.col("kind") == name
        for name in ("blank", "bad", "no_text", "good")
    }
    file_stats = checkpoint(
        with_record(lines)
        .withColumn("kind", kind)
        .groupBy(*file_cols)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.count("*").alias("n_lines"),
            F.min(F.when(conditions["n_bad"], F.col("line_id"))).alias("first_bad_id"),
        )
    )
    # Ids are not contiguous, so derive the line number by counting lines, which avoids a sort.
    bad_files = file_stats.filter(F.col("n_bad") > 0).select(
        *file_cols, "n_lines", "first_bad_id"
    )
    first_bad_lines = (
        look_up(
            lines.select(*file_cols, "line_id"), bad_files, file_cols, weight="n_lines"
        )
        .groupBy(*file_cols)
        .agg(
            F.count_if(F.col("line_id") <= F.col("first_bad_id")).alias(
                "first_bad_line"
            )
        )
    )
    complete_folders = file_stats.filter(
        F.col("file_name") == filesystem.SUCCESS_MARKER
    ).select("folder", F.lit(True).alias("marked"))
    return (
        file_stats.join(first_bad_lines, file_cols, "left")
        .join(complete_folders, "folder", "left")
        .select(
            *file_cols,
            is_data_file().alias("is_data"),
            *conditions,
            "first_bad_line",
            F.col("marked").isNotNull().alias("folder_complete"),
        )
    )
