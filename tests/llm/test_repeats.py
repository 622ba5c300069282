import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from briefsmith.llm import queries
from briefsmith.llm.repeats import find_repeats, remove_repeats
from briefsmith.llm.suffix_sort import MODULUS, Suffixes, sort_suffixes
from tests.helpers import in_order, collect_sorted_rows
from tests.llm.cases import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
)


def reference_repeated_spans(rows, window):
    """Find repeated byte windows by brute force. Return (doc_id, removed spans, kept bytes) rows."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    hash_counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        mask = bytearray(len(text))
        for i, h in enumerate(doc_hashes):
            if hash_counts[h] > 1:
                mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(text, mask) if not is_removed),
            )
        )
    return in_order(results)


def reference_repeated_word_counts(rows, min_words=51):
    """Return the number of words covered by repeated n-grams per document ID, by brute force."""
    doc_words = [(text or "").encode().split() for _, text in rows]
    ngram_hashes = [
        [hash(tuple(w[i : i + min_words])) for i in range(len(w) - min_words + 1)]
        for w in doc_words
    ]
    hash_counts = Counter(h for doc_hashes in ngram_hashes for h in doc_hashes)
    results = {}
    for (doc_id, _), doc_hashes in zip(rows, ngram_hashes):
        starts = [i for i, h in enumerate(doc_hashes) if hash_counts[h] > 1]
        results[doc_id] = len(
            {start + offset for start in starts for offset in range(min_words)}
        )
    return results


def collect_repeated_spans(spark, rows, *args):
    repeats_df = find_repeats(documents(spark, rows), *args)
    results = repeats_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    return in_order(
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in results
    )


@pytest.mark.parametrize("modulus", [MODULUS, 251])
def test_suffixes_are_sorted_even_when_hashes_collide(modulus):
    for seed in range(20):
        data = bytes(random.Random(seed).choices(b"\x00ab", [1, 8, 1], k=60))
        starts = np.arange(len(data) + 1)
        lengths = np.minimum(len(data) - starts, 20)
        suffixes = Suffixes(np.frombuffer(data, np.uint8), starts, lengths)
        order, lcp = sort_suffixes(suffixes, np.array([0, 1, 24, 61]), modulus)
        texts = [data[start : start + 20] for start in order]
        assert sorted(order[1:24]) == list(range(1, 24)) and sorted(order) == list(
            starts
        )
        assert texts[1:24] == sorted(texts[1:24]) and texts[24:] == sorted(texts[24:])
        for i, (prev, text) in enumerate(zip(texts, texts[1:]), start=1):
            expected_lcp = max(
                n for n in range(min(len(prev), len(text)) + 1) if prev[:n] == text[:n]
            )
            assert lcp[i] == (-1 if i in (1, 24) else expected_lcp)


def test_find_repeats_handles_edge_cases_and_length_threshold(spark):
    passage = generate_text(1, 200).encode().decode("ascii", "ignore")
    rows = [
        *make_edge_case_rows(),
        *((20, f"<{passage[:400]}>"), (21, f"[{passage[:400]}]")),
        *((22, f"<{passage[500:899]}>"), (23, f"[{passage[500:899]}]")),
        *(
            (24, generate_text(2, 40)),
            (25, generate_text(3, 40)),
            (26, generate_text(2, 40) + generate_text(3, 40)),
        ),
        *(
            (27, "y" * 400),
            (28, "z" * 401),
            (
                29,
                f"{generate_text(4, 90)}|{generate_text(5, 50)}|{generate_text(4, 90)}",
            ),
        ),
    ]
    assert collect_repeated_spans(spark, rows) == reference_repeated_spans(rows, 400)


@pytest.mark.parametrize(
    "window, group_stretches", [(9, 1000), (30, 3), (101, 4), (400, 4)]
)
def test_splitting_skewed_groups_matches_reference(spark, window, group_stretches):
    rng = random.Random(window)
    parts = ["".join(rng.choices("abé", k=rng.randint(1, window))) for _ in range(7)]
    rows = [
        (n, "".join(rng.choices([*parts, str(n)], k=rng.randint(0, 9))))
        for n in range(120)
    ]
    assert collect_repeated_spans(
        spark, rows, window, group_stretches
    ) == reference_repeated_spans(rows, window)


def test_remove_repeats_preserves_character_boundaries_and_input_columns(spark):
    passage = generate_text(1, 100)
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"cĩ{passage}èd"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "ab"), (2, "cd"), (4, None), (5, "")]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *docs_df.columns[2:]) for row in expected
    ]


def test_passages_are_removed_by_word_count_regardless_of_word_length(spark):
    rng = random.Random(0)
    letters = " ".join(rng.choices("abcdefghij", k=51))
    fifty_words = " ".join("".join(rng.choices("klmnop", k=6)) for _ in range(50))
    cjk_text = "".join(rng.choices("盒子山水火", k=134))
    passages = enumerate([letters, fifty_words, cjk_text])
    rows = [(n, f"{a}{passage}{b}") for n, passage in passages for a, b in ("()", "[]")]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows)), "doc_id", "text"
    ) == [
        (doc_id, text if fifty_words in text else text[0] + text[-1])
        for doc_id, text in rows
    ]


def test_filtering_short_spans_still_finds_all_long_repeats(spark):
    rng = random.Random(1)
    parts = [generate_text(n, rng.randint(5, 60)) for n in range(60)]
    rows = [
        (n, f" {generate_text(100 + n, 9)} ".join(rng.choices(parts, k=3)))
        for n in range(50)
    ]
    actual = collect_repeated_spans(
        spark, rows, 101, 4, False, lambda span: len(span) >= 200
    )
    assert any(spans for _, spans, _ in actual)
    for (_, spans, _), (_, expected_spans, _) in zip(
        actual, reference_repeated_spans(rows, 200), strict=True
    ):
        assert all(end - start >= 200 for start, end in spans)
        assert all(
            any(a <= start and end <= b for a, b in spans)
            for start, end in expected_spans
        )


def test_empty_input_has_no_repeats(spark):
    assert collect_repeated_spans(spark, []) == []


def test_sample_repeat_statistics_match_reference(spark, sample_dir):
    rows = sorted(load_sample_documents(sample_dir))
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    word_counts = reference_repeated_word_counts(rows)
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (word_counts[doc_id], bool(spans or word_counts[doc_id]))
        for doc_id, spans, kept_bytes in reference_repeated_spans(rows, 400)
    ]
    assert (
        collect_sorted_rows(queries.remove_repeated_strings(spark, sample_dir))
        == expected
    )


def test_passage_below_byte_threshold_is_reported_but_not_removed(spark, tmp_path):
    # These texts are synthetic test data.
    passage, short_passage = (
        " ".join(f"{c}{n}" for n in range(k)) for c, k in (("a", 51), ("b", 50))
    )
    texts = [
        f"x {passage} y",
        f"z\n{passage}",
        f"x {short_passage}",
        f"y {short_passage}",
        None,
        "字" * 200,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.remove_repeated_strings(spark, str(tmp_path))
    expected = [(0, 51, True)] * 2 + [(0, 0, False)] * 3 + [(600, 0, True)]
    rows = collect_sorted_rows(
        result_df, "doc_id", "n_removed", "n_passage_words", "has_repeats"
    )
    assert rows == [(doc_id, *row) for doc_id, row in enumerate(expected)]
