"""Streaming jobs for the assistant: question answering and incremental document indexing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from briefsmith.functions.labels import RETRIEVAL_KEYWORDS
from briefsmith.jobs.answering import ANSWER_COLUMNS, store_answers, answers_table
from briefsmith.jobs.knowledge import PassageTable
from briefsmith.operators.inference import EncoderLoader, ModelLoader
from briefsmith.operators.neighbors import PassageIndex
from briefsmith.operators.retrieval import route
from briefsmith.runtime.bounded import broadcast_if_small
from briefsmith.streaming.runner import StreamJob


def answers(
    questions: DataFrame,
    path: str,
    index: PassageIndex | None,
    persona: str,
    load_model: ModelLoader,
    load_encoder: EncoderLoader | None = None,
    keywords: Sequence[str] = RETRIEVAL_KEYWORDS,
) -> StreamJob:
    """Build a streaming job that appends one answer per question.

    The answers table is the only state. Questions are deduplicated against it by id, so neither
    redelivered questions, however late, nor batches replayed after a restart reach the model.
    """
    table = answers_table(questions.sparkSession, path)

    def answer_batch(batch_df: DataFrame, _batch_id: int) -> None:
        answered_ids = broadcast_if_small(table.look_up(batch_df).select("question_id"))
        unanswered = route(batch_df, keywords, index).join(
            answered_ids, "question_id", "left_anti"
        )
        store_answers(unanswered, index, table, persona, load_model, load_encoder)

    def read_answers(spark: SparkSession) -> DataFrame:
        return answers_table(spark, path).read().select(*ANSWER_COLUMNS)

    return StreamJob(
        questions.writeStream.foreachBatch(answer_batch), path, read_answers
    )


def knowledge_uploads(
    uploads: DataFrame, path: str, load_encoder: EncoderLoader | None = None
) -> StreamJob:
    """Build a streaming job that idempotently merges uploads and deletes into a passage table."""
    table = PassageTable(uploads.sparkSession, path, load_encoder)
    writer = uploads.writeStream.foreachBatch(
        lambda batch_df, _batch_id: table.merge(batch_df)
    )
    return StreamJob(
        writer, path, lambda spark: PassageTable(spark, path, load_encoder).read()
    )
