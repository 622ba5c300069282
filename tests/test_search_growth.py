"""Check shuffle size and memory use when both search inputs are large. All data is synthetic."""

import tracemalloc
from contextlib import suppress
from functools import partialmethod
from pathlib import Path

import numpy as np
import pytest

from briefsmith.jobs import answering
from briefsmith.operators import cells, neighbors, regions, retrieval, vectors
from briefsmith.operators.neighbors import PassageIndex
from briefsmith.plans import named_queries
from briefsmith.runtime.bounded import deduplicate_by_key
from tests import awkward
from tests.helpers import NOON, make_df, collect_sorted_rows

N_ROWS, WIDTH = 320, 384
STORED_VECTOR_QUERIES = [
    "prompt_token_budget",
    "nearest_passages",
    "assemble_context",
    "source_usage",
    "knowledge_gaps",
    "stream_answer_questions",
    "answer_questions",
]


def make_random_vectors(n_rows, seed):
    return np.random.default_rng(seed).standard_normal((n_rows, WIDTH), np.float32)


@pytest.fixture(scope="module")
def unclustered_dir(spark, data_root, tmp_path_factory):
    """Write tables where no region can be pruned, so every question must scan every block."""
    word_ids = np.random.default_rng(0).integers(300, size=(2 * N_ROWS, 20))
    texts = [" ".join(f"w{word}" for word in row) for row in word_ids]
    passages = list(zip(range(N_ROWS), texts, make_random_vectors(N_ROWS, 1).tolist()))
    questions = list(
        zip(range(N_ROWS), texts[N_ROWS:], make_random_vectors(N_ROWS, 2).tolist())
    )
    tables = {
        "passages": [(n, f"{n}.md", 0, text, vector) for n, text, vector in passages],
        "knowledge_files": [(f"{n}.md", text) for n, text, _ in passages],
        "knowledge_vectors": [(n, f"{n}.md", 0, vector) for n, _, vector in passages],
        "questions": [
            (n, NOON, f"swot {text}", vector) for n, text, vector in questions
        ],
        "judged_questions": [
            (n, text, [f"{n}.md"], vector) for n, text, vector in questions
        ],
    }
    return awkward.write(
        tmp_path_factory.mktemp("unclustered"), tables, data_root / "sf0.01"
    )


def get_shuffle_file_sizes(spark):
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def track_checkpoint_shuffle_files(spark, monkeypatch, shuffle_sizes):
    """Record shuffle file sizes at each checkpoint, before garbage collection deletes the files."""
    original_checkpoint = neighbors.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        shuffle_sizes.update(get_shuffle_file_sizes(spark))
        return checkpointed_df

    monkeypatch.setattr(neighbors, "checkpoint", checkpoint_spy)


@pytest.fixture
def large_indexes(monkeypatch):
    init_without_broadcast = partialmethod(PassageIndex.__init__, max_broadcast_rows=0)
    monkeypatch.setattr(PassageIndex, "__init__", init_without_broadcast)


def test_refresh_stores_each_vector_once(
    spark, unclustered_dir, large_indexes, monkeypatch
):
    row_counts, original_build = [], regions._build

    def build_spy(df, *args):
        row_counts.append(df.count())
        original_build(df, *args)

    monkeypatch.setattr(regions, "_build", build_spy)
    assert named_queries()["refresh_answers"](spark, unclustered_dir).count() == N_ROWS
    assert row_counts == [N_ROWS, N_ROWS]


@pytest.fixture(scope="module")
def odd_questions_dir(spark, data_root, tmp_path_factory):
    """Write tables with duplicate and blank questions, and ones with a null ID, text or vector."""
    passages = list(enumerate(make_random_vectors(24, 1).tolist()))
    question_vectors = make_random_vectors(2, 2).tolist()
    questions = [
        *[(1, "swot w1", question_vectors[0])] * 2,
        *[(None, "w2", question_vectors[1])] * 2,
        *(
            (2, None, question_vectors[0]),
            (3, " ", question_vectors[0]),
            (4, "swot w4", None),
            (5, "w5", question_vectors[1]),
        ),
        (6, "swot w6", passages[-1][1]),
    ]
    tables = {
        "knowledge_files": [(f"{n}.md", f"w{n}") for n, _ in passages[:12]],
        "knowledge_vectors": [(n, f"{n}.md", 0, vector) for n, vector in passages[:12]],
        "passages": [(n, f"{n}.md", 0, f"w{n}", vector) for n, vector in passages[12:]],
        "questions": [(n, NOON, text, vector) for n, text, vector in questions],
    }
    return awkward.write(tmp_path_factory.mktemp("odd"), tables, data_root / "sf0.01")


def spy_on_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


@pytest.mark.parametrize("max_rows, n_scanned", [(100, []), (20, [24]), (10, [12, 12])])
def test_refresh_routes_once_and_scans_each_vector_once(
    spark, odd_questions_dir, monkeypatch, max_rows, n_scanned
):
    init_with_limit = partialmethod(PassageIndex.__init__, max_broadcast_rows=max_rows)
    monkeypatch.setattr(PassageIndex, "__init__", init_with_limit)
    route_calls = spy_on_calls(monkeypatch, retrieval, "route")
    scan_calls = spy_on_calls(monkeypatch, neighbors, "_scan")
    rows = collect_sorted_rows(
        named_queries()["refresh_answers"](spark, odd_questions_dir)
    )
    assert [(row[0], row[2].count("[Source: ")) for row in rows] == [
        (1, 3),
        (4, 0),
        (5, 0),
        (6, 3),
    ]
    assert [row[3][:2] for row in rows[1:]] == ["1:", "1:", "2:"]
    assert len(route_calls) == 1
    assert [entries_df.count() for entries_df, *_ in scan_calls] == n_scanned


@pytest.fixture(scope="module")
def many_questions_dir(spark, data_root, tmp_path_factory):
    """Write tables whose size is dominated by question vectors, with some duplicate questions."""
    passages, questions = (
        list(enumerate(make_random_vectors(n, n).tolist())) for n in (5, N_ROWS)
    )
    tables = {
        "passages": [(n, f"{n}.md", 0, f"w{n}", vector) for n, vector in passages],
        "questions": [
            (n, NOON, f"swot w{n}", vector) for n, vector in questions + questions[:5]
        ],
    }
    return awkward.write(
        tmp_path_factory.mktemp("questions"), tables, data_root / "sf0.01"
    )


@pytest.mark.parametrize("name", STORED_VECTOR_QUERIES)
def test_question_vectors_are_shuffled_once(
    spark, many_questions_dir, large_indexes, monkeypatch, name
):
    existing_files = get_shuffle_file_sizes(spark)
    shuffle_sizes = {}
    original_attach = PassageIndex._attach

    def attach_spy(*args):
        shuffle_sizes.update(get_shuffle_file_sizes(spark))
        return original_attach(*args)

    monkeypatch.setattr(PassageIndex, "_attach", attach_spy)
    track_checkpoint_shuffle_files(spark, monkeypatch, shuffle_sizes)
    rows = collect_sorted_rows(named_queries()[name](spark, many_questions_dir))
    assert len(set(rows)) == len(rows) > 0
    shuffle_bytes = sum(
        size for path, size in shuffle_sizes.items() if path not in existing_files
    )
    assert 0 < shuffle_bytes < 1.7 * make_random_vectors(N_ROWS, 0).nbytes


@pytest.mark.parametrize("name", ["stream_answer_questions", "answer_questions"])
def test_question_vectors_are_shuffled_once_with_small_index(
    spark, many_questions_dir, monkeypatch, name
):
    existing_files = get_shuffle_file_sizes(spark)
    shuffle_sizes = {}
    original_fill_in = answering._fill_in

    def fill_in_spy(*args):
        shuffle_sizes.update(get_shuffle_file_sizes(spark))
        original_fill_in(*args)

    monkeypatch.setattr(answering, "_fill_in", fill_in_spy)
    assert named_queries()[name](spark, many_questions_dir).count() == N_ROWS
    shuffle_bytes = sum(
        size for path, size in shuffle_sizes.items() if path not in existing_files
    )
    assert 0 < shuffle_bytes < 1.7 * make_random_vectors(N_ROWS, 0).nbytes


def test_stream_answers_edge_case_questions_once(spark, odd_questions_dir):
    answers_df = named_queries()["stream_answer_questions"](spark, odd_questions_dir)
    rows = [
        (*row[:2], row[2].count("[Source: ")) for row in collect_sorted_rows(answers_df)
    ]
    assert rows[-4:] == [(1, True, 3), (4, True, 0), (5, False, 0), (6, True, 3)]
    assert set(rows[:-4]) == {(None, False, 0)}


@pytest.mark.parametrize("max_rows", [0, 10])
def test_deduplicate_keeps_one_row_per_key(spark, max_rows):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "e"), (None, "e")]
    deduplicated = deduplicate_by_key(
        make_df(spark, "id int, text string", rows), "id", max_rows
    ).collect()
    assert len(deduplicated) == 4 and {row.id for row in deduplicated} == {
        1,
        2,
        3,
        None,
    }
    assert set(map(tuple, deduplicated)) <= set(rows)


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("k", [1, 3])
def test_block_search_is_exact_with_bounded_memory(k):
    points = make_random_vectors(16_000, 1)
    queries = np.vstack([make_random_vectors(1200, 2), points[:300]])
    distance_bounds = np.full(len(queries), np.inf)
    cell = cells.divide(points)
    hits, peak_bytes = measure_peak_memory(
        cells.search, queries, distance_bounds, points, cell, k
    )
    expected_indices, expected_distances = vectors.nearest_rows(queries, points, k)
    assert hits.point.tolist() == expected_indices.ravel().tolist()
    assert hits.distance.tolist() == expected_distances.ravel().tolist()
    assert peak_bytes < 2 * points.nbytes


def test_indexing_does_not_copy_block():
    points = np.tile(make_random_vectors(4000, 1), (4, 1))
    indices, peak_bytes = measure_peak_memory(vectors.first_copies, points, 3)
    assert indices.tolist() == list(range(12_000)) and peak_bytes < points.nbytes / 2
    assert measure_peak_memory(cells.divide, points)[1] < points.nbytes / 2
