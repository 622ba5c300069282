import zlib
from itertools import accumulate

import numpy as np
import pytest

from briefsmith.llm import perfect_hash, queries, ranges
from briefsmith.llm.token_store import TokenStore, write_tokens
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.cases import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 50_000])
def test_perfect_hash_assigns_each_key_a_unique_slot(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) << np.uint64(40)
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.slots(keys, pilots[perfect_hash.buckets(keys, n_keys)], n_keys)
    assert sorted(slots) == list(range(n_keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="Equal keys"):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


def reference_token_store(tokenizer, rows, end_id, id_type="<u2"):
    """Return the expected (doc_id, start offset, token IDs) for each stored document."""
    candidates = {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        candidates.setdefault(doc_id, []).append(ids)
    keys = sorted(candidates.keys() - {None})
    sequences = [
        min(candidates[key], key=lambda ids: np.array(ids, id_type).tobytes())
        for key in keys
    ]
    return list(zip(keys, accumulate(map(len, sequences), initial=0), sequences))


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_shards_store_raw_token_ids_in_order_and_support_key_lookup(
    spark, tmp_path, word_vocabulary, word_tokenizer, end_id, id_type
):
    rows = [
        *make_edge_case_rows(),
        *((100 + 7 * n, generate_text(n, 200)) for n in range(150)),
    ]
    docs_df = documents(spark, rows)
    expected = reference_token_store(word_tokenizer, rows, end_id, id_type)
    write_tokens(
        docs_df,
        word_vocabulary,
        tmp_path,
        end_id,
        shard_text_bytes=50_000,
        keys_per_part=20,
    )

    shard_paths = sorted(tmp_path.glob("shards/*"))
    stored_ids = np.frombuffer(
        b"".join(path.read_bytes() for path in shard_paths), id_type
    )
    assert len(shard_paths) > 2 and stored_ids.tolist() == [
        token_id for *_, ids in expected for token_id in ids
    ]

    store = TokenStore(spark, tmp_path)
    assert all(store.get(doc_id).tolist() == ids for doc_id, _, ids in expected)
    assert all(store.get(101 + 7 * n) is None for n in range(300))
    lookup_keys = [(doc_id,) for doc_id, *_ in expected[::3]] * 2 + [(None,), (101,)]
    fetched_rows = collect_sorted_rows(
        store.fetch(make_df(spark, "doc_id bigint", lookup_keys))
    )
    assert [
        (*row[:2], np.frombuffer(row[2], "<u4").tolist()) for row in fetched_rows
    ] == expected[::3]


def test_hot_key_is_deduplicated_before_sort(
    spark, tmp_path, monkeypatch, word_vocabulary, word_tokenizer
):
    original_sort = ranges.sort_into_ranges
    sort_input_counts = []

    def counting_sort(payloads_df, *sort_args):
        sort_input_counts.append(payloads_df.count())
        return original_sort(payloads_df, *sort_args)

    monkeypatch.setattr(ranges, "sort_into_ranges", counting_sort)
    rows = [(1, "first"), *((2, generate_text(n, 20)) for n in range(300)), (3, "last")]
    store = write_tokens(documents(spark, rows), word_vocabulary, tmp_path, end_id=1)
    assert sort_input_counts == [3]
    assert all(
        store.get(doc_id).tolist() == ids
        for doc_id, _, ids in reference_token_store(word_tokenizer, rows, 1)
    )


def test_empty_table_produces_empty_store(spark, tmp_path, word_vocabulary):
    store = write_tokens(documents(spark, []), word_vocabulary, tmp_path, end_id=1)
    assert store.n_tokens == 0 and store.get(1) is None
    assert store.fetch(documents(spark, [(1, "a")])).collect() == []


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir, word_tokenizer):
    expected = reference_token_store(
        word_tokenizer, load_sample_documents(sample_dir), end_id=1
    )
    assert collect_sorted_rows(queries.store_token_ids(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
