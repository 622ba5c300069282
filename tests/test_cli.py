"""End-to-end tests for the CLI subcommands. All reviews, documents and questions are synthetic."""

import json

import pytest

from briefsmith.cli import main
from tests.helpers import make_df, read_part_lines, collect_sorted_rows, write_files


@pytest.fixture
def run(spark, tmp_path):
    """Write sample questions and return a CLI runner that expands `@` to the test's temp directory."""
    rows = [(1, "How is delivery to islands?"), (2, "Hello")]
    make_df(spark, "question_id bigint, question string", rows).write.parquet(
        f"{tmp_path}/questions"
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_runs_from_raw_reviews_to_model_evaluation(spark, run, tmp_path):
    lines = [
        json.dumps({"text": f"Kettle number {n} works", "rating": n % 6})
        for n in range(150)
    ]
    write_files(tmp_path, {"raw/Electronics/reviews.jsonl": lines})
    commands = [
        "build-corpus --input-root @raw --output @corpus --quota 120 --topics kettle=Kitchen",
        "profile-corpus --corpus @corpus --output @profile --strict",
        "prepare-training-set --corpus @corpus --output @set --size 80",
        "finetune --training-set @set --output @tuned --passes 2",
        "score --corpus @corpus --export @tuned/model",
        "evaluate --questions @questions --output @compared --base @tuned/base",
        "evaluate --questions @questions --output @compared --tuned @tuned/model",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert (
        sum(
            len(read_part_lines(output_dir))
            for output_dir in tmp_path.glob("corpus/*.jsonl")
        )
        == 120
    )
    assert spark.read.parquet(f"{tmp_path}/compared/side_by_side").dropna().count() == 2


def test_stored_and_fresh_indexes_give_the_same_answers(spark, run, tmp_path):
    fact = "Delivery to the islands takes four days."
    write_files(
        tmp_path,
        {"docs/a.md": ["# Shipping", fact], "docs/b.md": ["Margins are thin."]},
    )
    document_args = "--documents @docs --files a.md b.md missing.md"
    assert run(f"build-index {document_args} --output @index") == 0
    assert run("answer --questions @questions --index @index --output @stored") == 0
    assert (
        run(
            f"answer-from-documents {document_args} --questions @questions --output @fresh"
        )
        == 0
    )
    assert (
        run("stream answers --inbox @questions --index @index --output @streamed") == 0
    )
    stored, fresh, streamed = (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), "question_id", "response"
        )
        for name in ("stored/batch-*", "fresh/answers", "streamed/batch-*")
    )
    assert stored == fresh == streamed and stored[0] == (1, fact)


def test_restarted_stream_processes_only_new_files(run, tmp_path, capsys):
    line = json.dumps({"text": "Fair price", "rating": 5})
    for lines, expected_count in [([line], 1), ([line, "{cut", line], 3)]:
        write_files(tmp_path, {f"raw/A B/{expected_count}.jsonl": lines})
        assert run("stream review-profile --inbox @raw --output @profile") == 0
        assert (
            f"|AB|Pricing|positive|{expected_count}|"
            in capsys.readouterr().out.replace(" ", "")
        )


def test_named_query_persists_result_and_side_outputs(spark, run, tmp_path, sample_dir):
    assert run(f"query stage_raw_reviews --data {sample_dir} --output @kept") == 0
    output_dirs = list(tmp_path.glob("kept/written/raw_input/*"))
    assert spark.read.parquet(f"{tmp_path}/kept/result").count() == len(output_dirs) > 0


def test_exits_with_error_when_no_input_is_loaded(run):
    assert run("build-corpus --input-root @nowhere --output @corpus") == 1
