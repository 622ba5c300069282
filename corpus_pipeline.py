"""Convert crawled documents to token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the document schema, including any extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.llm import bpe, decontamination, near_duplicates, quality, repeats
from briefsmith.llm.queries import BYTE_VOCABULARY, load
from briefsmith.llm.vocabulary import Vocabulary
from briefsmith.runtime import filesystem, frames, scratch
from briefsmith.runtime.session import get_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive or noisy documents. Null and empty texts count as short.

    Rows are evaluated independently, so duplicate rows and null IDs get no special handling.
    """
    return quality.drop_rejected(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at an 80% similarity threshold, keeping the lowest ID per cluster.

    Rows with the same ID are reduced to one, and rows with a null ID are dropped. Documents with
    no words are excluded from clustering.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicated passages longer than 50 words and recompute `n_chars`.

    Documents left empty by the removal are dropped, as are long duplicate rows. Rows whose text
    was already null or empty are kept.
    """
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Null and empty texts are kept.

    Rows are evaluated independently, so duplicate rows and null IDs get no special handling.
    """
    return decontamination.drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, BPE `token_ids`, `n_tokens` and the SHA-256 hash of the decoded text.

    Each input row produces one output row, regardless of ID. Null or empty text yields no tokens.
    """
    encoded_df = bpe.encode(docs, Vocabulary(spark, BYTE_VOCABULARY), and_decode=True)
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet to a new directory, `<output>/<stage_name>`, and read
    back by the next stage. `output` defaults to a shared scratch directory that exists for the
    lifetime of the application.
    """
    output = output or scratch.create_scratch_folder(spark, "pipeline")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = frames.save(
            stage(spark, docs, sf_dir), filesystem.join(output, name), mode="error"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    options = parser.parse_args()
    run(get_session(), options.tables, options.output)
