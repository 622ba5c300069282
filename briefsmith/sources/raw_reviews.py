"""The landing zone: one folder of raw JSON lines per category."""

import logging
import math
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from briefsmith.runtime import filesystem
from briefsmith.runtime.bounded import collect_bounded
from briefsmith.runtime.scratch import materialize_partitioned
from briefsmith.runtime.session import run_concurrently
from briefsmith.sources import text_files

logger = logging.getLogger(__name__)

RAW_FOLDER = "raw_input"
TARGET_FILE_BYTES = 128 << 20

# Spark zero-pads part numbers to five digits; beyond that, file names would sort out of order.
_MAX_FILES = 100_000


def write_raw_lines(
    lines: DataFrame, root: str, file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, str | None]:
    """Write each `line` unchanged to its `category` folder, overwriting existing contents.

    Reading a folder's files in name order yields its lines in `line_id` order. Each category is
    written as a separate job to isolate failures. Return a mapping from category to error
    message, or to None on success.
    """
    # Stage large inputs by category hash, since a category name may not be a valid path.
    lines = lines.select(
        "line_id", "category", "line", F.hash("category").alias("bucket")
    )
    n_bytes = F.sum(F.octet_length("line") + 1).alias("n_bytes")
    category_sizes = lines.groupBy("category", "bucket").agg(n_bytes)
    category_stats = collect_bounded(category_sizes, "category folders")
    if sum(stats.n_bytes for stats in category_stats) > file_bytes:
        lines = materialize_partitioned(lines, "bucket")

    def write_category(stats: Row) -> tuple[str, str | None]:
        bucket_lines = lines.filter(F.col("bucket") == stats.bucket)
        category_lines = bucket_lines.filter(F.col("category") == stats.category)
        n_files = min(math.ceil(stats.n_bytes / file_bytes), _MAX_FILES)
        partitioned = (
            category_lines.repartitionByRange(n_files, "line_id")
            if n_files > 1
            else category_lines.coalesce(1)
        )
        writer = (
            partitioned.sortWithinPartitions("line_id")
            .select("line")
            .write.mode("overwrite")
        )
        try:
            writer.text(filesystem.safe_join(root, stats.category))
        except (ValueError, PySparkException, Py4JJavaError) as error:
            logger.warning("Could not land category %r: %s", stats.category, error)
            return stats.category, str(error)
        return stats.category, None

    return dict(run_concurrently(lines.sparkSession, write_category, category_stats))


def list_existing_categories(
    spark: SparkSession, root: str, categories: Sequence[str]
) -> list[str]:
    """Return the given categories that have a folder, sorted and deduplicated."""
    return sorted(set(filesystem.names(spark, root)).intersection(categories))


def count_lines_and_bytes(
    spark: SparkSession, root: str, categories: Sequence[str]
) -> DataFrame:
    """Count the lines and bytes in each category's data files."""
    return (
        text_files.read_lines(spark, root, categories)
        .groupBy(F.col("folder").alias("category"), "file_name", "file_size")
        .count()
        .groupBy("category")
        .agg(F.sum("count").alias("n_lines"), F.sum("file_size").alias("n_bytes"))
    )
