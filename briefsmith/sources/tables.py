"""Schemas and readers for the Parquet tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from briefsmith.runtime import filesystem
from briefsmith.runtime.session import estimate_task_count

# Explicit schemas avoid schema inference from file footers and are required for streaming reads.
SCHEMAS = {
    "reviews": (
        "review_id bigint, category string, product_id string, user_id string,"
        " reviewed_at timestamp_ntz, rating double, overall double, title string, text string,"
        " helpful_vote int, verified_purchase boolean, images array<struct<url string, width int>>"
    ),
    "review_lines": "line_id bigint, category string, line string",
    "templates": "task_type string, standard boolean, instruction string",
    "phrases": "phrase_key string, task_type string, slot string, stars string, phrase string",
    "examples": "example_id bigint, split string, text string",
    "corpus_lines": "line_id bigint, folder string, file_name string, line string",
    "knowledge_files": "source string, text string",
    "knowledge_uploads": "upload_id bigint, source string, uploaded_at timestamp_ntz, text string",
    "passages": (
        "passage_id bigint, source string, chunk_no int, chunk string, embedding array<float>"
    ),
    "knowledge_vectors": "vector_id bigint, source string, chunk_no int, embedding array<float>",
    "judged_questions": (
        "judged_id bigint, question string, sources array<string>, embedding array<float>"
    ),
    "questions": (
        "question_id bigint, asked_at timestamp_ntz, question string, embedding array<float>"
    ),
    "model_outputs": (
        "output_id bigint, question_id bigint, model string, replied_at timestamp_ntz,"
        " decoded string"
    ),
    "trainer_log": (
        "entry_id bigint, run_id bigint, logged_at timestamp_ntz, step bigint, loss double,"
        " eval_loss double, learning_rate double, train_runtime double"
    ),
}

_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is either a Parquet file or a folder of them."""
    return filesystem.join(data_dir, f"{name}.parquet")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the on-disk size of a table in bytes."""
    return filesystem.size_in_bytes(spark, [table_path(data_dir, name)])


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Queries with expensive per-row work can set `spread` if the table's first column is unique.
    A table small enough that its scan would leave most cores idle is then repartitioned by that
    column. Larger tables are never shuffled.
    """
    path = filesystem.literal(table_path(data_dir, name))
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if spread:
        n_bytes = table_bytes(spark, data_dir, name)
        n_tasks = estimate_task_count(spark, n_bytes)
        if n_bytes // _MIN_SPLIT_BYTES + 1 <= n_tasks // 2:
            return df.repartition(n_tasks, df.columns[0])
    return df
