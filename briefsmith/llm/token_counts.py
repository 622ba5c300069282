"""Token counting backed by a persistent cache, so that no text is encoded twice.

The cache is a Parquet table of content digests and counts, with one folder per tokenizer version.
Only digests are joined against the cache. Texts are shuffled only when there are cache misses and
the list of misses is too large for Spark to broadcast.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.llm import batches, groups
from briefsmith.llm.columns import long_id
from briefsmith.llm.storage import stored
from briefsmith.llm.vocabulary import PIECE_BYTES, Vocabulary
from briefsmith.runtime import filesystem, frames

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Read cached counts, deduplicating by digest since concurrent jobs may append the same one."""
    if not filesystem.exists(spark, folder):
        return frames.empty(spark, _CACHE_SCHEMA)
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(filesystem.literal(folder))
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _encode_cache_misses(
    contents: DataFrame, misses: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.pieces(record_batches, "content", PIECE_BYTES):
            _, offsets = vocabulary.encode(chunk["content"])
            yield pa.record_batch(
                {"digest": chunk["digest"], "n_tokens": np.diff(offsets)}
            )

    join_keys = ["holder", "digest"]
    texts = contents.join(misses, join_keys, "left_semi").dropDuplicates(join_keys)
    return texts.select("digest", "content").mapInArrow(count_partition, _CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_path: str,
    normalize: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `was_cached` per row, and update the cache.

    Text is hashed and tokenized after `normalize`, which by default only repairs invalid UTF-8;
    `n_bytes` is the size before normalization. New counts are written to `cache_path` eagerly.

    Null text is treated as empty and has no tokens. Duplicate rows and rows with null IDs each get
    a result row. Other columns are ignored, and empty input leaves the cache unchanged.
    """
    spark = docs.sparkSession
    folder = filesystem.join(cache_path, f"tokenizer={vocabulary.version}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    contents = docs.select(
        long_id(),
        F.xxhash64("doc_id").alias("holder"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.coalesce(normalize(text), F.lit("")).cast("binary").alias("content"),
    ).withColumn("digest", F.coalesce(F.unhex(F.sha2("content", 256)), F.lit(b"")))
    digests = stored(contents.drop("content"))

    # Pick one representative document per uncached text so duplicates do not skew a single task.
    distinct_digests = digests.groupBy("digest").agg(F.min("holder").alias("holder"))
    misses = stored(
        distinct_digests.join(_read_cache(spark, folder), "digest", "left_anti")
    )
    if not misses.isEmpty():
        _encode_cache_misses(contents, misses, vocabulary).write.mode("append").parquet(
            folder
        )

    counts = _read_cache(spark, folder).join(misses, "digest", "left")
    counts = counts.select(
        "digest", "n_tokens", F.col("holder").isNull().alias("was_cached")
    )
    doc_counts = groups.look_up(digests, counts, "digest", spread_by="doc_id")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")
