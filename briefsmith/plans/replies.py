"""Queries that run model inference and compare the responses."""

from pyspark.sql import DataFrame, SparkSession

from briefsmith.jobs import answering
from briefsmith.operators import responses
from briefsmith.operators.inference import ModelLoader
from briefsmith.plans import sql
from briefsmith.runtime.scratch import create_scratch_folder
from briefsmith.sources.tables import load
from briefsmith.standins import (
    HeadEchoModel,
    LeadEchoModel,
    RepeatingModel,
    TailEchoModel,
)

_NUMBERED_CTE = """numbered AS (
    SELECT question_id, row_number() OVER (ORDER BY question_id) AS example_no, question
    FROM (SELECT DISTINCT question_id, question FROM questions WHERE question IS NOT NULL))"""


def batch_generate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_model: ModelLoader = RepeatingModel,
    retry_failed: bool = False,
) -> DataFrame:
    """Run resumable batch inference on all questions, recording failed prompts as error rows."""
    questions_df = responses.evaluation_questions(load(spark, data_dir, "questions"))
    requests_df = questions_df.withColumnRenamed("question", "prompt")
    output = output or create_scratch_folder(spark, "replies")
    return answering.generate_responses(
        requests_df, output, load_model, retry_failed=retry_failed
    )


BATCH_GENERATE_SQL = f"""
WITH {_NUMBERED_CTE}
SELECT question_id,
    if(length(question) > 2048, 'ERROR: context exceeded', {sql.strip("right(question, 512)")})
        AS response,
    length(question) > 2048 AS failed
FROM numbered"""


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_base: ModelLoader | None = HeadEchoModel,
    load_tuned: ModelLoader | None = TailEchoModel,
) -> DataFrame:
    """Run the base and tuned models on every question and return their responses side by side."""
    questions_df = load(spark, data_dir, "questions")
    output = output or create_scratch_folder(spark, "evaluation")
    return answering.evaluate_models(questions_df, output, load_base, load_tuned)


EVALUATE_MODELS_SQL = f"""
WITH {_NUMBERED_CTE}
SELECT question_id, example_no, '### Instruction:\n' || question || '\n\n### Response:\n' AS prompt,
    {sql.strip(sql.response_section("prompt || left(question, 150)"))} AS base_response,
    {sql.strip(sql.response_section("prompt || right(question, 200)"))} AS tuned_response
FROM numbered"""


def grade_heldout_replies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_model: ModelLoader = LeadEchoModel,
) -> DataFrame:
    """Score a model's response to each validation and test example against the reference."""
    held_out_df = load(spark, data_dir, "examples").filter("split IN ('val', 'test')")
    return answering.score_responses(
        held_out_df, output or create_scratch_folder(spark, "grades"), load_model
    )


def extract_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the response from each raw decoded output, dropping the echoed prompt."""
    return responses.extract(load(spark, data_dir, "model_outputs"))


EXTRACT_RESPONSES_SQL = f"""
SELECT DISTINCT output_id, question_id, model, {sql.REPLY} AS response,
    coalesce({sql.count_occurrences("decoded", "### Response:")}, 0)::int AS n_markers
FROM model_outputs"""


def compare_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the latest stored base and tuned model responses, numbered in question order."""
    latest_df = responses.latest_by_model(load(spark, data_dir, "model_outputs"))
    return responses.side_by_side(load(spark, data_dir, "questions"), latest_df).select(
        "question_id", "example_no", "question", "base_response", "tuned_response"
    )


COMPARE_RESPONSES_SQL = f"""
WITH {_NUMBERED_CTE}, {sql.LAST_ATTEMPTS_CTE}
SELECT numbered.*, base.response AS base_response, tuned.response AS tuned_response
FROM numbered
LEFT JOIN (FROM last_attempts WHERE model = 'base') AS base USING (question_id)
LEFT JOIN (FROM last_attempts WHERE model = 'tuned') AS tuned USING (question_id)"""


def response_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, empty and report-formatted responses per model."""
    return responses.format_report(load(spark, data_dir, "model_outputs"))


RESPONSE_FORMAT_REPORT_SQL = f"""
WITH {sql.LAST_ATTEMPTS_CTE}
SELECT model, count(*) AS n_outputs, count(*) - count(reply) AS n_failed,
    count(*) FILTER (reply = '') AS n_empty,
    count(*) FILTER (starts_with(reply, '## ')) AS n_titled,
    count(*) FILTER (reply ILIKE '%strengths%' AND reply ILIKE '%weaknesses%'
        AND reply ILIKE '%opportunities%' AND reply ILIKE '%threats%') AS n_swot,
    avg(length(reply)) AS avg_len
FROM (SELECT model, if(starts_with(decoded, 'ERROR:'), NULL, response) AS reply FROM last_attempts)
GROUP BY model"""
