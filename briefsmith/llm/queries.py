"""Queries that run this package's operators on Parquet tables with production settings.

Each query takes a Spark session and a data directory. Queries that write files also take an
`output` path, which defaults to a shared scratch directory that lasts as long as the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.llm import (
    bpe,
    decontamination,
    near_duplicates,
    quality,
    repeats,
    sharding,
    token_counts,
    token_store,
    url_filter,
    warc,
)
from briefsmith.llm.columns import utf8
from briefsmith.llm.url_filter import ALLOW, BLOCK, Rule
from briefsmith.llm.vocabulary import Vocabulary
from briefsmith.runtime import filesystem, scratch
from briefsmith.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512
END_ID = 1
NEAR_DUPLICATE_PERCENT = 85

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table without enforcing a schema."""
    return spark.read.parquet(filesystem.literal(table_path(data_dir, table)))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its aliases."""
    rules = url_filter.rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(load(spark, data_dir, "pages"), rules)


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and read back record metadata."""
    output = output or scratch.create_scratch_folder(spark, "archive")
    warc.write_archives(load(spark, data_dir, "pages"), output)
    return warc.read_archives(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest benchmark item."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, load(spark, data_dir, "benchmark")).drop(
        "text"
    )


def group_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and mark the smallest id in each cluster as `kept`."""
    config = near_duplicates.SimilarityConfig(percent=NEAR_DUPLICATE_PERCENT)
    return near_duplicates.group_near_duplicates(
        load(spark, data_dir, "documents"), config
    )


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
        lambda first: array_to_string(words[first:first + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY a, b),
links AS (
    SELECT a, b FROM shared
    JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * n >= 85 * (one.n_shingles + other.n_shingles - n)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON member = a)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""


def shard_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to size-limited shards, and read back each one's shard assignment."""
    output = output or scratch.create_scratch_folder(spark, "shards")
    docs, shards = sharding.write_shards(load(spark, data_dir, "documents"), output)
    assignments = docs.select(
        "doc_id", "shard", F.octet_length(utf8()).cast("bigint").alias("n_bytes")
    )
    manifest = shards.select(
        "shard", "prefix", F.col("n_bytes").alias("shard_bytes"), "oversized"
    )
    return assignments.join(manifest, "shard").select(
        *assignments.columns, *manifest.columns[1:]
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Count the tokens in each document, encoding only texts that are not already in `cache`."""
    counts = token_counts.count_tokens(
        load(spark, data_dir, "documents"),
        Vocabulary(spark, BYTE_VOCABULARY),
        cache or scratch.create_scratch_folder(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of the token ids and decoded text."""
    vocabulary = Vocabulary(spark, BYTE_VOCABULARY)
    encoded = bpe.encode(
        load(spark, data_dir, "documents"), vocabulary, and_decode=True
    )
    ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each document's token ids to a binary key-value store, and fetch them back by key."""
    docs = load(spark, data_dir, "documents")
    output = output or scratch.create_scratch_folder(spark, "token-store")
    store = token_store.write_tokens(
        docs, Vocabulary(spark, WORD_VOCABULARY), output, END_ID
    )
    return store.fetch(docs).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long substrings duplicated in the corpus, and report byte counts per document.

    A repeated passage of over 50 words is reported even if it has too few bytes to be removed.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    repeats_df = repeats.find_repeats(docs, passage_words=repeats.PASSAGE_WORDS)
    n_bytes = F.octet_length(utf8()).cast("bigint")
    return repeats_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_words",
        ((F.size("removed_spans") > 0) | (F.col("n_passage_words") > 0)).alias(
            "has_repeats"
        ),
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and mark those that pass all rules as `kept`."""
    quality_df = quality.evaluate_quality(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "compression_ratio"),
    )
