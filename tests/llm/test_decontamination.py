import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from briefsmith.llm import latent, queries
from briefsmith.llm.decontamination import LeakCriteria, drop_leaks, find_leaks
from briefsmith.llm.words import Pattern, hash_words
from tests.helpers import (
    make_df,
    get_physical_plan,
    read_table_rows,
    collect_sorted_rows,
)
from tests.llm.cases import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SMALL_CRITERIA = LeakCriteria(shape=latent.SpaceConfig(n_terms=4096, rank=64))

sequences = st.lists(st.integers(0, 4), max_size=14)


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[-1])
            )
    return row[-1]


def wrap_in_random_text(seed, text):
    return f"{generate_text(seed, 40 + seed % 37)} {text} {generate_text(-seed - 10**6, 90)}"


@given(sequences, sequences, st.integers(1, 8))
@settings(deadline=None, database=None, max_examples=300)
def test_lcs_matches_dynamic_programming_reference(left, right, window_size):
    assert Pattern(left).common_subsequence(right) == reference_lcs_length(left, right)
    windows = (right[start : start + window_size] for start in range(len(right) + 1))
    max_lcs_length = max(reference_lcs_length(left, window) for window in windows)
    assert Pattern(left).closest_subsequence(right, window_size) == max_lcs_length


def test_hash_words_ignores_case_and_punctuation():
    words = hash_words(
        pa.array(["“ÉTÉ”—Привет, 盒子x2!", "été привет 盒 子 X2", ""], pa.binary())
    )
    assert words.offsets.tolist() == [0, 5, 10, 10]
    assert words.of(0).tolist() == words.of(1).tolist() and len(set(words.hashes)) == 5


def test_svd_matches_exact_svd_regardless_of_partitioning(spark):
    texts = [generate_text(n % 20, 16) for n in range(300)]
    config = latent.SpaceConfig(n_terms=512, rank=24, oversampling=40)
    df = make_df(spark, "content binary", [(text,) for text in texts])
    space, partitioned_space = (
        latent.fit_space([(df.repartition(n), 1.0)], config) for n in (1, 5)
    )
    terms = latent.split_passages(
        hash_words(pa.array(texts, pa.binary())), config
    ).terms
    counts = np.array([np.bincount(row, minlength=512)[:512] for row in terms])
    tfidf = counts * np.log(302 / ((counts > 0).sum(axis=0) + 1))
    expected = np.linalg.svd(tfidf / np.linalg.norm(tfidf), compute_uv=False)[:24]
    assert np.allclose(
        [space.singular_values, partitioned_space.singular_values], expected, atol=1e-3
    )
    projected = latent.project(terms, space.term_vectors)
    assert np.allclose(projected @ projected.T, tfidf @ tfidf.T, atol=1e-2)


def test_finds_copies_and_paraphrases_when_item_count_exceeds_rank(spark):
    rng = random.Random(0)
    items = [(n, generate_text(5000 + n, 15 + n % 60)) for n in range(600)]

    def paraphrase(text):
        words = text.split()
        for i in rng.sample(range(len(words)), len(words) // 5):
            words[i] = rng.choice(["", "other", f"quite {words[i]}s"])
        return " ".join(words)

    copies = [
        (n, wrap_in_random_text(n, text.upper() + "?")) for n, text in items[:200]
    ]
    paraphrases = [
        (n, wrap_in_random_text(n, paraphrase(text))) for n, text in items[200:400]
    ]
    shuffled = [(n, " ".join(sorted(text.split()))) for n, text in items[400:500]]
    clean = [(n, generate_text(n, 400)) for n in range(1000, 1300)]
    docs_df = documents(spark, copies + paraphrases + shuffled + clean)
    leaks_df = find_leaks(docs_df, make_df(spark, ITEMS_SCHEMA, items)).filter(
        "contaminated"
    )
    matches = dict(collect_sorted_rows(leaks_df, "doc_id", "item_id"))
    assert all(doc_id == item_id < 400 for doc_id, item_id in matches.items())
    assert matches.keys() >= set(range(200)) and len(matches) >= 390


def test_partial_match_is_contaminated_only_when_answer_is_present(spark):
    words = [f"term{n}" for n in range(30)]
    partial_match = " ".join(
        "other" if n % 3 == 0 else word for n, word in enumerate(words)
    )
    items_df = make_df(
        spark, f"{ITEMS_SCHEMA}, solution string", [(7, " ".join(words), "Forty-two")]
    )
    rows = [
        (1, wrap_in_random_text(1, f"{partial_match} forty two")),
        (2, wrap_in_random_text(2, f"{partial_match} forty one")),
    ]
    rows += [(n, generate_text(n, 200)) for n in range(3, 100)]
    leaks_df = find_leaks(
        documents(spark, rows), items_df, SMALL_CRITERIA, answer="solution"
    ).filter("overlap > 0")
    assert collect_sorted_rows(
        leaks_df, "doc_id", "contaminated", "overlap", "answer_found", "item_id"
    ) == [
        (1, True, 2 / 3, True, 7),
        (2, False, 2 / 3, False, 7),
    ]


def test_handles_edge_cases_in_both_tables_with_multiple_item_blocks(spark):
    long_item = generate_text(70, 3000)
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, generate_text(10, 30)),
        (7, long_item),
    ]
    items += [
        (5, generate_text(8, 40)),
        (5, generate_text(8, 40)),
        (6, generate_text(8, 40)),
        (8, generate_text(6, 30_000)[-300:]),
    ]
    docs_df = documents(
        spark,
        [*make_edge_case_rows(), (20, wrap_in_random_text(20, long_item[9000:9400]))],
    )
    leaks_df = find_leaks(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), SMALL_CRITERIA, block_bytes=10_000
    )
    rows = collect_sorted_rows(leaks_df, "doc_id", "item_id", "contaminated")
    assert len(rows) == len(make_edge_case_rows()) + 1 and None not in {
        row[2] for row in rows
    }
    assert [row[:2] for row in rows if row[2]] == [
        (None, None),
        (6, 8),
        (8, 6),
        (8, 6),
        (20, 7),
    ]


@pytest.mark.parametrize("n_docs, n_items", [(2, 0), (0, 2)])
def test_handles_empty_documents_or_benchmark(spark, n_docs, n_items):
    rows = [(n, generate_text(n, 60)) for n in range(2)]
    docs_df = documents(spark, rows[:n_docs])
    assert collect_sorted_rows(
        drop_leaks(
            docs_df, make_df(spark, ITEMS_SCHEMA, rows[:n_items]), SMALL_CRITERIA
        )
    ) == collect_sorted_rows(docs_df)


def test_sample_leaks_match_brute_force_search(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_table_rows(sample_dir, "benchmark")]
    texts = {
        doc_id: normalize(text) for doc_id, text in load_sample_documents(sample_dir)
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    leaks_df = queries.find_benchmark_leaks(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert collect_sorted_rows(leaks_df, "doc_id", "contaminated") == expected and any(
        dict(expected).values()
    )
