import random
import re
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from briefsmith.llm import batches, queries, shingles
from briefsmith.llm.hashing import mix
from briefsmith.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.helpers import in_order, collect_sorted_rows
from tests.llm.cases import documents, make_edge_case_rows, generate_text


def plain_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, len(words) > 0))}


def reference_duplicate_groups(rows, threshold_percent):
    """Group near-duplicates by computing the Jaccard similarity of all pairs."""
    shingle_sets = [(doc_id, plain_set(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged_group, merged_group)
    return in_order(
        (n, len(shingle_set), min(groups[n]), n is not None and n == min(groups[n]))
        for n, shingle_set in shingle_sets
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(3)}"
    return " ".join(words)


def to_shingle_sets(arrays):
    return shingles.Sets(
        np.concatenate(arrays),
        batches.sizes_to_offsets([len(array) for array in arrays]),
    )


def reference_signature(elements, n_slots):
    """Compute a SuperMinHash signature from each element's full permutation (no early stopping)."""
    signature = np.full(n_slots, np.inf)
    hashes = np.array([mix(elements, seed=rank) for rank in range(n_slots)]).T.tolist()
    for element_hashes in hashes:
        slots = list(range(n_slots))
        for rank, bits in enumerate(element_hashes):
            swap_index = rank + ((bits >> 32) * (n_slots - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank + bits % 2**32 / 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [
        mix(np.arange(size, dtype=np.uint64), seed=size)
        for size in (0, 1, 2, 9, 40, 700)
    ]
    expected = [reference_signature(elements, 32) for elements in sets]
    assert np.array_equal(shingles.super_minhash(to_shingle_sets(sets), 32), expected)


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    elements = np.random.default_rng(0).integers(2**63, size=(600, 30), dtype=np.uint64)
    subsets = (elements[:, :24], elements[:, 6:])
    left, right = (
        shingles.super_minhash(to_shingle_sets(subset), 160) for subset in subsets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.var() < 0.7 * 0.6 * 0.4 / 160


def test_intersection_sizes_are_exact_for_rare_and_frequent_shingles():
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(n // 70, 60), n % 9, rng) for n in range(80)
    ] + ["", "A b", "a\tB "]
    counts = shingles.intersection_sizes(
        shingles.shingle_sets(pa.array(texts, pa.binary()), 5)
    )
    sets = list(map(plain_set, texts))
    assert all(
        counts[a, b] == len(sets[a] & sets[b])
        for a, b in combinations(range(len(sets)), 2)
    )


def test_grouping_handles_edge_cases_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(104)]
    prefixes = [
        (20 + n, " ".join(words[:length])) for n, length in enumerate([104, 89, 76])
    ]
    rows = [
        *make_edge_case_rows(),
        *prefixes,
        (30, "ONE"),
        (31, "É"),
        (32, "é"),
        (33, generate_text(90, 121)),
    ]
    actual = collect_sorted_rows(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(percent=85))
    )
    assert actual == reference_duplicate_groups(rows, 85)
    assert [row[2] for row in actual if row[0] in (21, 22)] == [20, 22]


def test_groups_spanning_multiple_blocks_stay_connected(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(0, 150), rng.randrange(7), rng)
        for _ in range(240)
    ]
    texts += [
        f"{generate_text(1, 90)} {generate_text(n // 2 + 10, 40)} {n}"
        for n in range(80)
    ]
    texts.append(generate_text(2, 150))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    grouped_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_shingles=1500)
    )
    assert collect_sorted_rows(grouped_df) == reference_duplicate_groups(rows, 80)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = documents(spark, make_edge_case_rows())
    texts_by_id = defaultdict(list)
    for doc_id, text in make_edge_case_rows():
        texts_by_id[doc_id].append(text)
    deduped_df = drop_near_duplicates(docs_df)
    expected_ids = sorted(
        {
            row[0]
            for row in reference_duplicate_groups(make_edge_case_rows(), 80)
            if row[3]
        }
    )
    extra_values = tuple(docs_df.columns[2:])
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df) == [
        (doc_id, max(texts_by_id[doc_id]), *extra_values) for doc_id in expected_ids
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_groups_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.NEAR_COPY_GROUPS_SQL).fetchall()
    assert collect_sorted_rows(
        queries.group_near_duplicate_documents(spark, sample_dir)
    ) == in_order(expected)
