"""Queries that build and maintain the passages of the knowledge base."""

from pyspark.sql import DataFrame, SparkSession

from briefsmith.jobs import knowledge
from briefsmith.operators import passages
from briefsmith.operators.inference import EncoderLoader
from briefsmith.plans import sql
from briefsmith.runtime.scratch import create_scratch_folder
from briefsmith.sources.documents import write_documents
from briefsmith.sources.tables import load
from briefsmith.standins import HashingEncoder


def build_knowledge_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_encoder: EncoderLoader = HashingEncoder,
) -> DataFrame:
    """Write the listed documents to files, then embed and index their passages for retrieval."""
    files_df = load(spark, data_dir, "knowledge_files")
    documents_dir = create_scratch_folder(spark, "documents")
    write_documents(files_df, documents_dir)
    output = output or create_scratch_folder(spark, "knowledge-index")
    return knowledge.build_index(files_df, documents_dir, output, load_encoder).passages


def chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passage counts per listed file and in total, flagging missing files."""
    return passages.loading_report(load(spark, data_dir, "knowledge_files"))


CHUNK_COUNTS_SQL = """
WITH files AS (
    SELECT source,
        CASE WHEN text IS NULL THEN 'missing' WHEN text = '' THEN 'empty' ELSE 'loaded' END
            AS status,
        coalesce(length(replace(text, chr(13) || chr(10), chr(10))), 0) AS n_chars,
        (n_chars + 299) // 300 AS n_chunks
    FROM knowledge_files)
SELECT * FROM files
UNION ALL
SELECT NULL, 'total', coalesce(sum(n_chars), 0)::bigint, coalesce(sum(n_chunks), 0)::bigint
FROM files"""


def refresh_knowledge_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the passage table, then incrementally merge document upserts and deletes."""
    table = knowledge.PassageTable(
        spark, output or create_scratch_folder(spark, "passage-table")
    )
    table.load(load(spark, data_dir, "knowledge_files"))
    table.merge(load(spark, data_dir, "knowledge_uploads"))
    return table.read()


REFRESH_KNOWLEDGE_INDEX_SQL = f"""
WITH {sql.LATEST_UPLOADS_CTE},
current_texts AS (
    SELECT * FROM latest
    UNION ALL SELECT source, NULL, text FROM knowledge_files ANTI JOIN latest USING (source))
{sql.select_passages("current_texts")}"""
