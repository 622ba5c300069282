"""Tests for the generation jobs. All questions and model replies are synthetic."""

import os
import re
import shutil
import threading

import pytest
from pyspark import TaskContext

from briefsmith.jobs import answering
from briefsmith.plans import assistant
from briefsmith.plans import replies as reply_queries
from tests.helpers import make_df, collect_sorted_rows

REQUESTS_SCHEMA = "question_id bigint, prompt string"


def make_stub_model_factory(reply_template):
    return lambda: lambda prompt, settings: reply_template.format(**vars(settings))


def extract_long_words(text):
    return set(re.findall(r"[^\W\d_]{5,}", text.lower()))


def test_serving_settings_are_passed_to_the_model(spark, tmp_path):
    model_factory = make_stub_model_factory(
        "{temperature} {top_p} {context_tokens} {max_new_tokens} {timeout_seconds}"
    )
    responses_df = answering.generate_responses(
        make_df(spark, REQUESTS_SCHEMA, [(1, "")]), tmp_path, model_factory
    )
    assert collect_sorted_rows(responses_df) == [(1, "0.3 0.9 2048 512 120", False)]


def test_replies_are_graded_by_longest_common_subsequence(spark, tmp_path):
    rows = [
        (
            1,
            "val",
            "Rain, THEN sun_7 ### Response:skipped### Response: sun rain then 7 é",
        ),
        (2, "test", "### Response:?"),
        *((3, "val", "no header"), (4, "test", None), (5, "train", "a### Response:a")),
    ]
    make_df(spark, "examples", rows).write.parquet(f"{tmp_path}/examples.parquet")
    graded_df = reply_queries.grade_heldout_replies(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(graded_df) == [
        (1, "val", "Rain, THEN sun_7", 5, 4, 3, 2 / 3),
        (2, "test", "", 0, 0, 0, 0),
    ]
    mean_scores = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/mean_score"))
    assert mean_scores == [("test", 1, 0), ("val", 1, 2 / 3)]


def test_worker_crash_does_not_drop_or_duplicate_responses(spark, tmp_path):
    def crashing_model(prompt, settings):
        if prompt.endswith("77") and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return prompt

    requests_df = make_df(spark, REQUESTS_SCHEMA, [(n, str(n)) for n in range(400)])
    responses_df = answering.generate_responses(
        requests_df, tmp_path, lambda: crashing_model
    )
    assert collect_sorted_rows(responses_df) == [(n, str(n), False) for n in range(400)]


def test_base_replies_are_persisted_and_reused_for_tuned_model_evaluation(
    spark, tmp_path
):
    questions_df = make_df(spark, "question_id bigint, question string", [(7, "Why?")])
    model_factory = make_stub_model_factory(
        "echo ### Response: {max_new_tokens} at {temperature} "
    )
    before = collect_sorted_rows(
        answering.evaluate_models(questions_df, tmp_path, model_factory, None)
    )
    after = collect_sorted_rows(
        answering.evaluate_models(questions_df, tmp_path, None, model_factory)
    )
    assert before == [
        (7, 1, "### Instruction:\nWhy?\n\n### Response:\n", "150 at 0.7", None)
    ]
    assert after == [(*before[0][:4], "200 at 0.1")]
    retrained = collect_sorted_rows(
        answering.evaluate_models(
            questions_df, tmp_path, model_factory, make_stub_model_factory("better")
        )
    )
    assert retrained == [(*before[0][:4], "better")]
    assert len(list(tmp_path.glob("base/batch-*"))) == 1


def test_question_routed_to_retrieval_gets_no_context_without_an_index(spark, tmp_path):
    questions_df = make_df(
        spark, "question_id bigint, question string", [(1, " A SWOT, please ")]
    )
    answers_df = answering.answer_questions(
        questions_df, None, tmp_path, "P", make_stub_model_factory("{nonsense}")
    )
    expected_prompt = "<|system|>P\n<|user|>A SWOT, please\n<|assistant|>"
    assert collect_sorted_rows(answers_df) == [
        (1, True, expected_prompt, "ERROR: 'nonsense'")
    ]
