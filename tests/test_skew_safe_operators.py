import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from briefsmith.errors import TooManyRowsError
from briefsmith.operators import distributions, sampling
from briefsmith.runtime import bounded, running
from tests.helpers import (
    assert_same_rows,
    assert_uniform,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

ID_PATTERNS = {
    "dense": list(range(400)),
    "outlier": [*range(399), 2**62],
    "full range": [-(2**63), 2**63 - 1, *(n * 2**54 + n for n in range(-199, 199))],
}


def make_grouped_rows(ids):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    return [(rng.choice(groups), n, rng.choice([None, rng.randrange(99)])) for n in ids]


@pytest.mark.parametrize("pattern", ID_PATTERNS)
def test_running_aggregates_match_reference_implementation(spark, pattern):
    rows = make_grouped_rows(ID_PATTERNS[pattern])
    values_by_group = defaultdict(list)
    expected = []
    for group, n, value in sorted(rows, key=lambda row: row[1]):
        preceding = values_by_group[group]
        totals = [
            agg_func(preceding) if preceding else None for agg_func in (sum, min, max)
        ]
        expected.append((group, n, value, *totals))
        preceding += [] if value is None else [value]
    value = F.col("value")
    aggregates = {
        "sum": running.running_sum(value),
        "least": running.running_min(value),
        "greatest": running.running_max(value),
    }
    df = make_df(spark, "group string, number bigint, value int", rows)
    assert_same_rows(
        collect_sorted_rows(
            running.with_preceding_aggregates(df, ["group"], "number", aggregates)
        ),
        expected,
    )


@pytest.mark.parametrize("pattern", ID_PATTERNS)
def test_row_number_and_group_limit_follow_id_order(spark, pattern):
    rows = make_grouped_rows(ID_PATTERNS[pattern])
    expected = [
        (*row, sum(r[0] == row[0] and r[1] <= row[1] for r in rows)) for row in rows
    ]
    df = make_df(spark, "group string, id bigint, value int", rows)
    assert_same_rows(
        collect_sorted_rows(running.with_row_number(df, ["group"], "id")), expected
    )
    limited_df = running.limit_per_group(df, ["group"], "id", 50)
    assert_same_rows(
        collect_sorted_rows(limited_df), [row for row in expected if row[-1] <= 50]
    )


@pytest.mark.parametrize("span", [0, 1, 2**20, 2**40, 2**63 - 1])
def test_block_size_is_bounded_at_every_level(spark, span):
    shifts = running.id_shifts(make_df(spark, "id bigint", [(0,), (span,)]), "id")
    assert (
        max(shifts) <= running.BLOCK_BITS
        and span >> sum(shifts) <= 2**running.BLOCK_BITS
    )


def test_row_number_distributes_large_group_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = running.with_row_number(spark.range(100_000), [], "id")
    assert numbered_df.filter(F.col("position") != F.col("id") + 1).isEmpty()
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("position") > 0)
    )
    assert max(count for _, count in partition_counts_df.collect()) < 30_000


def test_size_check_counts_rows_and_bytes(spark):
    df = make_df(
        spark,
        "text string, vector array<float>",
        [("é" * 500, [0.0] * 250), (None, None)],
    )
    assert bounded.is_small(df, max_rows=2, max_bytes=2100)
    assert not bounded.is_small(df, max_rows=1)
    assert not bounded.is_small(df, max_bytes=1999)
    with pytest.raises(TooManyRowsError):
        bounded.collect_bounded(df, "settings", max_rows=1)


def test_broadcasts_only_small_tables(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for max_rows, is_broadcast in [(10, True), (9, False)]:
        joined_df = spark.range(99).join(
            bounded.broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("max_rows", [4, 1000])
def test_look_up_matches_inner_join_at_any_table_size(spark, max_rows):
    keys = [0] * 200 + list(range(1, 60))
    lookup_rows = [(key, keys.count(key)) for key in range(50)]
    df = make_df(spark, "key int", [(key,) for key in keys])
    joined_df = bounded.look_up(
        df, make_df(spark, "key int, n int", lookup_rows), ["key"], "n", max_rows
    )
    assert collect_sorted_rows(joined_df) == [
        lookup_rows[key] for key in keys if key < 50
    ]


def make_length_counts(spark, groups):
    rows = [
        (name, int(length)) for name, lengths in groups.items() for length in lengths
    ]
    return distributions.length_counts(
        make_df(spark, "g string, x int", rows), ["g"], F.col("x")
    )


def test_box_stats_of_known_and_random_lengths(spark):
    lengths = np.random.default_rng(0).geometric(0.05, 501)
    groups = {
        "known": [1, 2, 3, 4, 5, 100],
        "lopsided": [0, 100, 100, 100],
        "random": lengths,
    }
    known_stats, skewed_stats, random_stats = collect_sorted_rows(
        distributions.box_stats(make_length_counts(spark, groups), ["g"])
    )
    assert known_stats[1:8] == (6, 2.25, 3.5, 4.75, 1, 5, 1)
    assert skewed_stats[1:8] == (4, 75, 100, 100, 75, 100, 1)
    assert random_stats[2:5] == tuple(np.percentile(lengths, [25, 50, 75]))


def test_histogram_includes_empty_bins_and_expands_zero_width_range(spark):
    counts_df = make_length_counts(spark, {"spread": [0, 50, 100], "constant": [7, 7]})
    bins = collect_sorted_rows(distributions.histogram(counts_df, ["g"]))
    assert len(bins) == 100
    assert [row for row in bins if row[-1]] == [
        ("constant", 25, 7.0, 7.02, 2),
        ("spread", 0, 0.0, 2.0, 1),
        ("spread", 25, 50.0, 52.0, 1),
        ("spread", 49, 98.0, 100.0, 1),
    ]


@pytest.mark.parametrize("n_rows, n_held", [(1, 1), (30, 3), (31, 4), (70_000, 7000)])
def test_holdout_is_exact_random_and_independent_of_partitioning(spark, n_rows, n_held):
    rows = collect_sorted_rows(sampling.split_holdout(spark.range(n_rows), "id"))
    assert sorted(position for _, position, _ in rows) == list(range(1, n_rows + 1))
    assert all(
        (subset == "eval") == (position <= n_held) for _, position, subset in rows
    )
    assert rows == collect_sorted_rows(
        sampling.split_holdout(spark.range(n_rows).repartition(3), "id")
    )
    if n_rows > 1:
        assert (
            abs(np.corrcoef([row[:2] for row in rows], rowvar=False)[0, 1])
            < 5 / n_rows**0.5
        )


def test_sample_one_per_group_is_uniform(spark):
    df = spark.range(8000).withColumn("group", (F.col("id") / 4).cast("int"))
    sampled_rows = sampling.sample_one_per_group(df, ["group"], "id").collect()
    assert sorted((row.group, row.n_rows) for row in sampled_rows) == [
        (n, 4) for n in range(2000)
    ]
    assert_uniform([row.id % 4 for row in sampled_rows], 4)


def test_prefiltering_does_not_change_sample(spark):
    prefiltered_df, unfiltered_df = (
        sampling.sample_rows(spark.range(9999), ["id"], 20, n) for n in (9999, 1)
    )
    assert (
        prefiltered_df.collect() == unfiltered_df.collect()
        and prefiltered_df.count() == 20
    )
