"""Check that sketches prune comparisons without changing results. All vectors are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from briefsmith.operators import sketches, vectors
from briefsmith.operators.neighbors import PassageIndex, explode_ranked_neighbors
from tests.helpers import make_df, collect_sorted_rows
from tests.test_neighbors import QUESTIONS_SCHEMA, matrices
from tests.test_search_growth import measure_peak_memory


def make_anisotropic_vectors(n_rows, seed, width=96, decay=1.0):
    """Generate unclustered vectors whose variance decays across randomly rotated axes."""
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]
    samples = np.random.default_rng(seed).normal(size=(n_rows, width))
    return np.float32((samples / np.arange(1, width + 1) ** decay) @ rotation)


def assert_exact_neighbors(queries, points, k):
    indices, distances = sketches.nearest_rows(queries, points, k)
    expected = vectors.nearest_rows(queries, points, k)
    np.testing.assert_array_equal(indices, expected[0])
    np.testing.assert_array_equal(distances, expected[1])


@pytest.mark.parametrize("max_broadcast_rows", [10_000, 5000])
def test_search_prunes_most_full_dimension_comparisons(
    spark, monkeypatch, max_broadcast_rows
):
    points = make_anisotropic_vectors(9000, seed=1)
    queries = make_anisotropic_vectors(2000, seed=2)
    expected_indices, expected_distances = vectors.nearest_rows(queries, points, 3)
    n_pairs = spark.sparkContext.accumulator(0)
    original_nearest_rows = vectors.nearest_rows

    def nearest_rows_spy(queries, points, k):
        n_pairs.add(len(queries) * len(points))
        return original_nearest_rows(queries, points, k)

    monkeypatch.setattr(vectors, "nearest_rows", nearest_rows_spy)
    passages_df = make_df(
        spark, "passage_id bigint, embedding array<float>", enumerate(points.tolist())
    )
    questions_df = make_df(
        spark, QUESTIONS_SCHEMA, [*enumerate(queries.tolist()), (-1, None)]
    )
    index = PassageIndex(passages_df.coalesce(1), max_broadcast_rows=max_broadcast_rows)
    hits = collect_sorted_rows(
        explode_ranked_neighbors(index.search(questions_df.coalesce(1)))
    )
    assert [row[2:] for row in hits] == list(
        zip(expected_distances.ravel(), expected_indices.ravel())
    )
    assert 0 < n_pairs.value < len(queries) * len(points) / 4


@given(matrices(), matrices(), st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=500)
def test_shortlist_includes_all_nearest_neighbors_despite_rounding(queries, points, k):
    exact_distances = np.square(queries[:, None].astype(float) - points).sum(axis=2)
    nearest_indices = exact_distances.argsort(axis=1, kind="stable")[:, :k]
    assert set(nearest_indices.ravel()) <= set(
        sketches._Sketches(points).shortlist(queries, k)
    )


@pytest.mark.parametrize("decay, offset", [(1, 0), (0, 0), (1, 20)])
def test_duplicate_vectors_and_ties_preserve_order(monkeypatch, decay, offset):
    monkeypatch.setattr(sketches, "_LEAST_PAIRS", 0)
    points, queries = (
        make_anisotropic_vectors(n, n, decay=decay) + offset for n in (1500, 600)
    )
    points[::300] = queries[::5] = points[0]
    assert_exact_neighbors(queries, points, 3)
    assert_exact_neighbors(queries[:0], points, 3)


@pytest.mark.parametrize("value", [np.nan, np.inf, 1e30, 0])
@pytest.mark.parametrize("side", [0, 1])
def test_search_matches_brute_force_on_edge_case_values(monkeypatch, side, value):
    monkeypatch.setattr(sketches, "_LEAST_PAIRS", 0)
    inputs = [make_anisotropic_vectors(n, n, width=12) for n in (600, 200)]
    inputs[side][7] = value
    with np.errstate(all="ignore"):
        assert_exact_neighbors(*inputs, 3)


def test_sketches_use_less_memory_than_brute_force():
    inputs = [make_anisotropic_vectors(n, n, width=384) for n in (600, 70_000)]
    peak_bytes = measure_peak_memory(sketches.nearest_rows, *inputs, 3)[1]
    assert peak_bytes < measure_peak_memory(vectors.nearest_rows, *inputs, 3)[1]
