"""Test streams by stopping after each input file and replaying the last batch on restart.

The reviews, questions, responses and malformed lines in these tests are synthetic.
"""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from briefsmith.operators import synthesis
from briefsmith.plans import streams
from briefsmith.sources.catalog import Catalog, load_catalog
from briefsmith.sources.tables import load
from briefsmith.streaming import assistant, reviews, training
from briefsmith.streaming.runner import read_table_stream, backfill
from tests.awkward import NAN
from tests.helpers import NOON, make_arrow_table, make_df, collect_sorted_rows

OLD_TIMESTAMP = NOON - timedelta(days=400)


@pytest.fixture
def stream(spark, tmp_path):
    """Provide a factory for functions that feed rows to a job, run it twice and return its output."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def open_stream(table_name, make_job, *args):
        def run_job():
            return collect_sorted_rows(
                make_job(
                    read_table_stream(spark, input_dir, table_name),
                    str(output_dir),
                    *args,
                ).catch_up()
            )

        def process_batch(rows):
            batch_id = len(list(input_dir.iterdir()))
            pq.write_table(
                make_arrow_table(table_name, rows), input_dir / f"{batch_id}.parquet"
            )
            # Backdate each file to well before the previous one to simulate late archive data.
            os.utime(
                input_dir / f"{batch_id}.parquet",
                (0, (NOON - timedelta(60 * batch_id)).timestamp()),
            )
            output_rows = run_job()
            # Delete the commit marker to simulate a crash right after the batch was written.
            for name in (f"{batch_id}", f".{batch_id}.crc"):
                (output_dir / "_progress/commits" / name).unlink()
            assert run_job() == output_rows
            return output_rows

        return process_batch

    return open_stream


def review(review_id, category="A", text="fine", **fields):
    return {"review_id": review_id, "category": category, "text": text, **fields}


def test_streamed_corpus_matches_batch_corpus(spark, data_dir):
    batch_df = synthesis.build_corpus_rows(
        load(spark, data_dir, "reviews"), load_catalog(spark, data_dir)
    )
    assert collect_sorted_rows(
        streams.stream_build_corpus(spark, data_dir)
    ) == collect_sorted_rows(batch_df)


@pytest.mark.parametrize("n_files", [1, 7])
def test_backfill_processes_all_rows_in_multiple_batches(spark, tmp_path, n_files):
    reviews_df = make_df(spark, "reviews", map(review, range(70)))
    reviews_df.repartition(n_files).write.parquet(f"{tmp_path}/reviews.parquet")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def make_job(stream_df, _path):
        return reviews.category_quota(stream_df, f"{tmp_path}/output")

    assert collect_sorted_rows(backfill(spark, tmp_path, "reviews", make_job)) == [
        ("A", 70, 70, 0)
    ]
    assert len(list(tmp_path.glob("output/admitted/batch-*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_named_stream_resumes_from_rocksdb_state_and_reads_new_files(spark, tmp_path):
    output_dir = tmp_path / "output"
    for n_reviews in (1, 2):
        input_df = make_df(
            spark, "reviews", [review(n_reviews, reviewed_at=NOON, rating=5)]
        )
        input_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/reviews.parquet")
        result_df = streams.stream_daily_sentiment(spark, tmp_path, output_dir)
        assert collect_sorted_rows(result_df) == [
            ("A", NOON.date(), n_reviews, 0, 0, 5.0)
        ]
    assert result_df.sparkSession is spark and any(
        output_dir.glob("_progress/state/0/*/*.changelog")
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_corpus_processes_each_review_exactly_once(spark, stream):
    process_batch = stream("reviews", reviews.corpus_examples, Catalog.built_in())
    rows = [review(0, text=None), *map(review, range(1, 40))]
    process_batch(rows[:15])
    batch_df = synthesis.build_corpus_rows(
        make_df(spark, "reviews", rows), Catalog.built_in()
    )
    assert process_batch(rows[15:]) == collect_sorted_rows(batch_df)


def test_profile_skips_malformed_lines(stream):
    process_batch = stream("review_lines", reviews.review_profile)
    first_result = process_batch(
        [(1, "A", '{"text": "ab", "overall": "5"}'), (2, "A", "{cut")]
    )
    assert first_result == [("A", "Quality", "positive", 1, 2.0, 2, 2)]
    second_result = process_batch([(3, "A", '{"text": " ABCD ", "rating": 4}')])
    assert second_result == [("A", "Quality", "positive", 2, 3.0, 2, 4)]


def test_late_review_updates_aggregate_for_its_event_date(stream):
    process_batch = stream("reviews", reviews.daily_sentiment)
    process_batch(
        [review(1, reviewed_at=OLD_TIMESTAMP, rating=5), review(2, reviewed_at=NOON)]
    )
    assert process_batch(
        [review(3, reviewed_at=OLD_TIMESTAMP, overall=1), review(4)]
    ) == [
        ("A", OLD_TIMESTAMP.date(), 1, 1, 0, 3.0),
        ("A", NOON.date(), 0, 0, 1, None),
    ]


def test_quota_and_accepted_reviews_persist_across_restarts(spark, stream, tmp_path):
    process_batch = stream("reviews", reviews.category_quota, 3)
    assert process_batch([review(50), review(60, text=None)]) == [("A", 2, 2, 0)]
    assert process_batch([*map(review, (30, 20, 40)), review(7, "B")]) == [
        ("A", 5, 3, 2),
        ("B", 1, 1, 0),
    ]
    assert process_batch([review(1)]) == [("A", 6, 3, 3), ("B", 1, 1, 0)]
    accepted_df = reviews.read_accepted_reviews(spark, tmp_path / "output").read()
    assert collect_sorted_rows(accepted_df, "review_id") == [(7,), (20,), (50,), (60,)]


def test_redelivered_question_is_answered_once(stream):
    process_batch = stream(
        "questions", assistant.answers, None, "P", lambda: lambda *_: str(1 / 0)
    )
    process_batch([(1, NOON, "one"), (1, NOON, "one"), (2, NOON, " ")])
    answers = process_batch([(3, OLD_TIMESTAMP, "three"), (1, NOON, "one")])
    assert [(row[0], row[3]) for row in answers] == [
        (n, "ERROR: division by zero") for n in (1, 3)
    ]


def test_late_upload_does_not_restore_deleted_file(stream):
    process_batch = stream("knowledge_uploads", assistant.knowledge_uploads)
    assert (
        len(process_batch([(1, "a", OLD_TIMESTAMP, "a" * 601), (2, "b", NOON, None)]))
        == 3
    )
    late_uploads = [(3, "a", OLD_TIMESTAMP, "short"), (4, "b", OLD_TIMESTAMP, "old")]
    assert process_batch(late_uploads) == [("a", 0, "short", 3)]


def test_loss_monitor_counts_late_entries_and_ignores_duplicates(stream):
    process_batch = stream("trainer_log", training.loss_monitor)
    latest_entry = (5, 1, NOON, 50, 0.5)
    assert process_batch([latest_entry]) == [(1, 1, 50, 0.5, None, False, False)]
    other_entries = [
        (1, 1, OLD_TIMESTAMP, 10, 2.0),
        (2, 1, NOON, 20, NAN, 0.7),
        (6, 1, NOON, 50, None, None, None, 9.0),
    ]
    assert process_batch([latest_entry, *other_entries]) == [
        (1, 4, 50, 0.5, 0.7, True, True)
    ]


def test_unpaired_response_is_buffered_and_retry_updates_pair(stream):
    process_batch = stream("model_outputs", training.response_pairs)
    assert (
        process_batch(
            [(5, 1, "tuned", NOON, "### Response: t"), (6, 1, "other", NOON, "x")]
        )
        == []
    )
    assert process_batch([(2, 1, "base", OLD_TIMESTAMP, "b")]) == [(1, 2, 5, "b", "t")]
    retry = (9, 1, "tuned", NOON, None)
    earlier_attempt = (1, 1, "base", NOON, "x")
    assert process_batch([retry, earlier_attempt]) == [(1, 2, 9, "b", None)]
