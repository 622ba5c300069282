"""Backfill queries that replay a full table through a streaming job in micro-batches.

An interrupted query resumes when called again with the same `output` path.
"""

from pyspark.sql import DataFrame, SparkSession

from briefsmith.jobs.knowledge import stored_index
from briefsmith.operators.inference import ModelLoader
from briefsmith.plans import sql
from briefsmith.sources.catalog import load_catalog
from briefsmith.standins import QuotingModel
from briefsmith.streaming import assistant, reviews, training
from briefsmith.streaming.runner import backfill


def stream_build_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert incoming reviews to examples, appending each to the corpus exactly once."""
    catalog = load_catalog(spark, data_dir)
    return backfill(
        spark, data_dir, "reviews", reviews.corpus_examples, catalog, output=output
    )


def stream_review_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts and length stats by category, topic and sentiment from raw lines."""
    return backfill(
        spark, data_dir, "review_lines", reviews.review_profile, output=output
    )


STREAM_REVIEW_PROFILE_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT category, {sql.topic("cleaned")} AS topic,
    {sql.rating_sentiment("coalesce(rating, overall)")} AS sentiment,
    count(*) AS n_reviews, {sql.length_stats("cleaned")}
FROM (SELECT *, lower(trim(text, ' ')) AS cleaned FROM parsed WHERE text IS NOT NULL)
GROUP BY ALL"""


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily sentiment counts per category, updating past days for late-arriving data."""
    return backfill(spark, data_dir, "reviews", reviews.daily_sentiment, output=output)


STREAM_DAILY_SENTIMENT_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT category, reviewed_at::date AS day,
    count(*) FILTER (score >= 4) AS n_positive, count(*) FILTER (score <= 2) AS n_negative,
    count(*) - n_positive - n_negative AS n_neutral, avg(score) AS avg_score
FROM labelled WHERE reviewed_at IS NOT NULL GROUP BY category, day"""


def stream_category_quota(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept up to 10,000 incoming reviews per category and count the rejected ones."""
    return backfill(spark, data_dir, "reviews", reviews.category_quota, output=output)


STREAM_CATEGORY_QUOTA_SQL = """
SELECT category, count(*) AS n_seen, least(n_seen, 10000) AS n_admitted,
    n_seen - n_admitted AS n_refused
FROM reviews GROUP BY category"""


def stream_answer_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_model: ModelLoader = QuotingModel,
) -> DataFrame:
    """Answer each incoming question once, ignoring duplicate deliveries."""
    index = stored_index(spark, data_dir)
    persona = load_catalog(spark, data_dir, templates=False).persona("serving")
    job_and_args = (assistant.answers, index, persona, load_model)
    return backfill(spark, data_dir, "questions", *job_and_args, output=output)


def stream_knowledge_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply document upserts and deletes to a passage table, handling out-of-order events."""
    job = assistant.knowledge_uploads
    return backfill(spark, data_dir, "knowledge_uploads", job, output=output)


STREAM_KNOWLEDGE_UPLOADS_SQL = (
    f"WITH {sql.LATEST_UPLOADS_CTE} {sql.select_passages('latest')}"
)


def stream_loss_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor fine-tuning runs for progress, latest and best loss, divergence and completion."""
    return backfill(
        spark, data_dir, "trainer_log", training.loss_monitor, output=output
    )


STREAM_LOSS_MONITOR_SQL = """
SELECT run_id, count(DISTINCT entry_id) AS n_entries, arg_max(step, entry_id) AS last_step,
    arg_max(loss, entry_id) FILTER (isfinite(loss) AND eval_loss IS NULL) AS last_loss,
    min(eval_loss) FILTER (isfinite(eval_loss)) AS best_eval_loss,
    count(*) FILTER (NOT isfinite(loss) OR NOT isfinite(eval_loss)) > 0 AS diverged,
    count(train_runtime) > 0 AS finished
FROM trainer_log GROUP BY run_id"""


def stream_pair_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pair base and tuned responses once both have arrived, and update the pair on a retry."""
    return backfill(
        spark, data_dir, "model_outputs", training.response_pairs, output=output
    )


STREAM_PAIR_RESPONSES_SQL = f"""
WITH {sql.LAST_ATTEMPTS_CTE}
SELECT question_id, base.output_id AS base_output_id, tuned.output_id AS tuned_output_id,
    base.response AS base_response, tuned.response AS tuned_response
FROM last_attempts AS base JOIN last_attempts AS tuned USING (question_id)
WHERE base.model = 'base' AND tuned.model = 'tuned'"""
