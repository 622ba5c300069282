"""Tests for review queries with random or approximate results."""

import math
import re
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from briefsmith.operators import review_reports, reviews
from briefsmith.plans import reviews as queries
from briefsmith.sources.tables import load
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows


def test_category_limit_applies_before_null_text_filter(spark):
    rows = [(9, "a", "late"), (2, "a", None), (1, "a", "first"), (50, "A", "")]
    df = make_df(spark, "review_id bigint, category string, text string", rows)
    assert collect_sorted_rows(
        reviews.drop_null_text(reviews.limit_per_category(df, 2))
    ) == [(1, "a", "first", 1), (50, "A", "", 1)]


def test_shards_are_balanced_and_preserve_all_columns(spark, data_dir, tmp_path):
    shard_sizes = Counter(
        row.shard
        for row in queries.rebalance_reviews(spark, data_dir, tmp_path).collect()
    )
    n_rows = shard_sizes.total()
    assert all(
        abs(shard_sizes[shard] - n_rows / 16) <= 2 * math.sqrt(n_rows) + 2
        for shard in range(16)
    )
    original_df = load(spark, data_dir, "reviews")
    sharded_df = spark.read.parquet(f"{tmp_path}/shards")
    assert (
        n_rows == original_df.count()
        and original_df.exceptAll(sharded_df.drop("shard")).isEmpty()
    )


def test_top_reviews_are_limited_before_shuffle(spark, sample_dir):
    pre_shuffle_plan = get_physical_plan(
        queries.swot_evidence(spark, sample_dir)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_distinct_count_estimates_are_accurate_at_high_cardinality(spark):
    df = spark.range(900_000).selectExpr(
        "string(id % 2) category",
        "string(id div 3) user_id",
        "string(id % 70001) product_id",
    )
    for _, _, n_users, n_products in review_reports.estimate_distinct_counts(
        df
    ).collect():
        assert abs(n_users / 300_000 - 1) < 0.03 and abs(n_products / 70_001 - 1) < 0.03


def assert_frequent_words(rows, true_counts):
    assert {row.category for row in rows} <= true_counts.keys()
    for category, counts in true_counts.items():
        n_words, rows_by_word = counts.total(), {
            row.word: row for row in rows if row.category == category
        }
        assert {
            word for word, count in counts.items() if count >= 0.005 * n_words
        } <= rows_by_word.keys()
        for word, row in rows_by_word.items():
            assert row.n_words == n_words and counts[word] >= 0.004 * n_words
            assert abs(row.n_occurrences - counts[word]) <= 0.001 * n_words


def test_finds_frequent_complaint_terms_among_many_rare_words(spark):
    word_id = (
        F.when(F.col("id") % 200 < 3, F.col("id") % 200)
        .otherwise(F.col("id"))
        .cast("string")
    )
    word = F.concat(
        F.lit("word"), F.translate(word_id, "0123456789", "abcdefghij")
    ).alias("text")
    df = spark.range(0, 200_000, numPartitions=2).select(
        word, F.lit("c").alias("category"), F.lit("negative").alias("sentiment")
    )
    true_counts = {"c": Counter(df.toArrow()["text"].to_pylist())}
    assert_frequent_words(
        review_reports.find_frequent_complaint_terms(df).collect(), true_counts
    )
