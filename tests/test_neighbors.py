"""Check every vector search strategy against a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from briefsmith.operators import vectors
from briefsmith.operators.neighbors import PassageIndex, explode_ranked_neighbors
from briefsmith.operators.regions import RegionIndex
from briefsmith.plans import assistant
from briefsmith.sources.tables import load
from tests.helpers import make_df, collect_sorted_rows

PASSAGES_SCHEMA = "passage_id bigint, chunk string, embedding array<float>"
QUESTIONS_SCHEMA = "question_id bigint, embedding array<float>"
BROADCAST_LIMIT_BY_STRATEGY = {
    "broadcast index": 1000,
    "broadcast questions": 100,
    "regions": 0,
}


def make_clustered_points(n_rows, seed, n_clusters=8):
    rng = np.random.default_rng(seed)
    centers = 3 * np.eye(12)[rng.integers(n_clusters, size=n_rows)]
    return np.float32(centers + rng.normal(scale=0.3, size=(n_rows, 12)))


def make_grid_points(n_rows, seed):
    return np.float32(np.random.default_rng(seed).integers(3, size=(n_rows, 4)))


def make_large_offset_points(n_rows, seed):
    return np.float32(np.random.default_rng(seed).normal(5000, 0.01, size=(n_rows, 6)))


def make_passage_rows(points):
    ids = np.random.default_rng(0).permutation(len(points)).tolist()
    return [
        {"passage_id": n, "chunk": f"c{n}", "embedding": v}
        for n, v in zip(ids, points.tolist())
    ]


def matrices():
    values = st.sampled_from([0, 1, -1, 0.1, 1e-20, 1000, 1000.001, 1e15])
    return arrays(
        np.float32,
        st.tuples(st.integers(1, 20), st.just(3)),
        elements=values.map(np.float32),
    )


@given(matrices(), matrices(), st.integers(1, 4))
@settings(deadline=None, database=None)
def test_float32_prefilter_keeps_all_nearest_neighbors(queries, points, k):
    exact_distances = np.square(queries[:, None].astype(float) - points).sum(axis=2)
    candidate_indices = vectors.first_copies(points, k)
    indices, distances = vectors.nearest_rows(queries, points[candidate_indices], k)
    assert (
        candidate_indices[indices].tolist()
        == exact_distances.argsort(axis=1, kind="stable")[:, :k].tolist()
    )
    assert distances.tolist() == np.sort(exact_distances, axis=1)[:, :k].tolist()


def test_to_matrix_rejects_vectors_of_unequal_length():
    with pytest.raises(ValueError, match="equally long"):
        vectors.to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]))


@pytest.mark.parametrize("length", [3, 1_100_000])
def test_reduce_arrays_sums_across_partitions(spark, length):
    def summarize(batches):
        for batch in batches:
            yield {"ramp": np.arange(length) * len(batch)}

    shapes = {"ramp": (length,), "unused": (2, 2)}
    totals = vectors.reduce_arrays(
        spark.range(0, 50, numPartitions=5), summarize, shapes
    )
    assert (totals["ramp"] == 50 * np.arange(length)).all() and not totals[
        "unused"
    ].any()


def test_tile_size_is_bounded_when_queries_skew_to_one_region(spark, tmp_path):
    passages_df = make_df(
        spark, PASSAGES_SCHEMA, make_passage_rows(make_clustered_points(1600, seed=1))
    )
    index = RegionIndex(passages_df, ["passage_id"], 3, tmp_path, tile_rows=50)
    identical_queries = enumerate(make_clustered_points(1, seed=2).tolist() * 400)
    queries_df = make_df(
        spark, "query bigint, embedding array<float>", identical_queries
    )
    probes_df = index.nearest_regions(queries_df)
    n_extra_regions = F.array_size(
        index.regions_within(F.lit(2.0), F.col("regions"), reach=1.0)
    )
    assert probes_df.agg(F.max(n_extra_regions)).first()[0] < len(index.sizes) / 4

    def count_tile_rows(queries, entries):
        assert "chunk" not in entries.column_names
        return pa.table({"queries": [len(queries)], "entries": [len(entries)]})

    tile_sizes = index.join(
        probes_df, count_tile_rows, "queries bigint, entries bigint"
    ).collect()
    assert len(tile_sizes) >= 8 and max(map(max, tile_sizes)) <= 75


def test_persisted_cells_prune_most_pairs_and_are_reused_only_for_same_table(
    spark, data_root, tmp_path
):
    passages_df = load(spark, data_root / "sf0.1", "passages")
    raw_questions_df = load(spark, data_root / "sf0.1", "questions").select(
        "question_id", "embedding"
    )
    questions_df = raw_questions_df.dropna().dropDuplicates(["question_id"])

    def search(df):
        # Small tiles give this table as many regions as a large one would have.
        index = PassageIndex(
            df, max_broadcast_rows=0, tile_rows=400, cells_path=tmp_path
        )
        return (
            collect_sorted_rows(explode_ranked_neighbors(index.search(questions_df))),
            index.pairs_compared.value,
        )

    hits, n_pairs = search(passages_df)
    assert hits == collect_sorted_rows(
        explode_ranked_neighbors(PassageIndex(passages_df).search(questions_df))
    )
    assert 0 < n_pairs < 0.15 * passages_df.count() * questions_df.count()
    index_files = set(tmp_path.rglob("part-*"))
    RegionIndex(passages_df.repartition(3), ["passage_id"], 3, tmp_path, tile_rows=400)
    assert set(tmp_path.rglob("part-*")) == index_files
    assert (
        RegionIndex(passages_df.limit(2), ["passage_id"], 3, tmp_path).entries.count()
        == 2
    )


def recall(approximate, exact):
    kth_distances = {row[0]: row[2] for row in exact}
    return np.mean([row[2] <= kth_distances[row[0]] for row in approximate])


def test_approximate_search_reaches_90_percent_recall(spark, data_dir):
    columns = ("question_id", "rank", "distance", "passage_id")
    approximate = collect_sorted_rows(
        assistant.approx_nearest_passages(spark, data_dir), *columns
    )
    exact = collect_sorted_rows(assistant.nearest_passages(spark, data_dir), *columns)
    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    assert approximate == sorted(approximate, key=lambda row: (row[0], *row[2:]))
    assert len({(row[0], row[3]) for row in approximate}) == len(approximate)
    assert recall(approximate, exact) >= 0.9


def test_approximate_search_probes_more_cells_for_unclustered_data(spark):
    noise = np.random.default_rng(0).normal(size=(5000, 24))
    index = PassageIndex(
        make_df(spark, PASSAGES_SCHEMA, make_passage_rows(noise[:2000]))
    )
    questions_df = make_df(spark, QUESTIONS_SCHEMA, enumerate(noise[2000:].tolist()))
    approximate_df = index.search_approximately(questions_df)
    exact_df = index.search(questions_df)
    actual_recall = recall(
        collect_sorted_rows(explode_ranked_neighbors(approximate_df)),
        collect_sorted_rows(explode_ranked_neighbors(exact_df)),
    )
    assert 0.93 <= actual_recall < 1 and index.measured_recall == pytest.approx(
        actual_recall, abs=0.02
    )
