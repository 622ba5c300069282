"""Parsing, comparing and scoring stored model responses.

`outputs` has the columns `output_id`, `question_id`, `model` and `decoded` (the raw text). Later
attempts have a higher `output_id`, and duplicate deliveries share the same one.
"""

from collections import defaultdict
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefsmith.functions import prompts
from briefsmith.functions.text import count_occurrences
from briefsmith.operators.retrieval import deduplicate_questions
from briefsmith.runtime.running import id_shifts, with_row_number

MODELS = ("base", "tuned")

# Expected format: a report starts with a title, and a SWOT analysis names all four sections.
TITLE_MARK = "## "
SWOT_SECTIONS = ("strengths", "weaknesses", "opportunities", "threats")


def extract(outputs: DataFrame) -> DataFrame:
    """Extract each attempt's `response` and count its response headers in `n_markers`."""
    return outputs.select(
        "output_id",
        "question_id",
        "model",
        prompts.reply("decoded").alias("response"),
        count_occurrences("decoded", prompts.RESPONSE_HEADER).alias("n_markers"),
    ).distinct()


def latest_by_model(outputs: DataFrame) -> DataFrame:
    """Return each model's latest output ID and response per question. Supports streaming input."""
    attempt = F.struct("output_id", prompts.reply("decoded").alias("response"))
    model_attempts = {
        name: F.when(F.col("model") == name, F.col("attempt")) for name in MODELS
    }
    return (
        outputs.filter(F.col("model").isin(*MODELS))
        .select("question_id", "model", attempt.alias("attempt"))
        .groupBy("question_id")
        .agg(*(F.max(model_attempts[name]).alias(name) for name in MODELS))
        .select(
            "question_id",
            *(F.col(name)["output_id"].alias(f"{name}_output_id") for name in MODELS),
            *(F.col(name)["response"].alias(f"{name}_response") for name in MODELS),
        )
    )


def evaluation_questions(questions: DataFrame) -> DataFrame:
    """Return deduplicated, non-null questions with their text unmodified."""
    non_null = questions.filter(F.col("question").isNotNull()).select(
        "question_id", "question"
    )
    return deduplicate_questions(non_null)


def side_by_side(questions: DataFrame, *response_dfs: DataFrame) -> DataFrame:
    """Number the evaluation questions by ID in `example_no` and left-join each response table."""
    shifts = id_shifts(questions, "question_id")
    df = with_row_number(
        evaluation_questions(questions), [], "question_id", "example_no", shifts
    )
    for response_df in response_dfs:
        df = df.join(response_df, "question_id", "left")
    return df


def _lcs_length(words: list[str], others: list[str]) -> int:
    """Return the longest common subsequence length, storing each DP row as an integer bitmask."""
    position_masks = defaultdict(int)
    for position, word in enumerate(words):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(words)) - 1
    for word in others:
        matches = row & position_masks[word]
        row = (row + matches | row - matches) & full_mask
    return len(words) - row.bit_count()


def with_rouge_l(responses: DataFrame) -> DataFrame:
    """Add word counts and the ROUGE-L `score` of `response` against `expected`; drop `expected`."""

    @F.arrow_udf("int")
    def lcs_length_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((a.as_py(), b.as_py()) for a, b in zip(left, right))
        return pa.array(starmap(_lcs_length, pairs), pa.int32())

    response_tokens, expected_tokens = (
        F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
        for name in ("response", "expected")
    )
    counts = {
        "n_expected": F.array_size(expected_tokens),
        "n_response": F.array_size(response_tokens),
        "n_common": lcs_length_udf(response_tokens, expected_tokens),
    }
    score = F.try_divide(
        2 * F.col("n_common"), F.col("n_expected") + F.col("n_response")
    )
    return (
        responses.withColumns(counts)
        .withColumn("score", F.zeroifnull(score))
        .drop("expected")
    )


def _contains_all_sections(lowercase_text: Column) -> Column:
    return F.least(*(lowercase_text.contains(section) for section in SWOT_SECTIONS))


def format_report(outputs: DataFrame) -> DataFrame:
    """Count each model's latest attempts that failed, are empty, or have a title or a full SWOT."""
    succeeded = ~F.col("decoded").startswith(prompts.ERROR_MARK)
    response = F.col("response")
    features = {
        "length": F.length(response),
        "titled": response.startswith(TITLE_MARK),
        "swot": _contains_all_sections(F.lower(response)),
    }
    # Compute features before selecting the latest attempts to avoid shuffling response text.
    return (
        outputs.withColumn("response", F.when(succeeded, prompts.reply("decoded")))
        .withColumns(features)
        .groupBy("model", "question_id")
        .agg(*(F.max_by(name, "output_id").alias(name) for name in features))
        .groupBy("model")
        .agg(
            F.count("*").alias("n_outputs"),
            F.count_if(F.col("length").isNull()).alias("n_failed"),
            F.count_if(F.col("length") == 0).alias("n_empty"),
            F.count_if("titled").alias("n_titled"),
            F.count_if("swot").alias("n_swot"),
            F.avg("length").alias("avg_len"),
        )
    )
