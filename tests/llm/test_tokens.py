"""Check encoding, decoding and token counts against the tokenizers library run on unsplit texts."""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from briefsmith.llm import batches, bpe, queries
from briefsmith.llm.token_counts import count_tokens
from briefsmith.llm.vocabulary import Vocabulary
from tests.helpers import make_df, in_order, collect_sorted_rows
from tests.llm.cases import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
)

TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x00",
    ),
    *(
        "a",
        "the",
        "ing",
        "Z",
        "7",
        "42",
        "Éß",
        "e\u0301",
        "İ",
        "Σ",
        "盒",
        "😀",
        "'",
        "'s",
        "'ll",
    ),
    *(".", ",", "!?", "...", "<", "|", "<|endoftext|>", "<|startoftext|>"),
]
short_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
repeated_texts = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS) | short_texts,
    st.sampled_from([1, 7, 600]),
)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_all(vocabulary, texts):
    return batches.to_list_array(
        *vocabulary.encode(pa.array(texts, pa.binary()))
    ).to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(short_texts, max_size=5))
@settings(deadline=None, database=None, max_examples=400)
def test_per_word_encoding_matches_reference_tokenizer(
    byte_vocabulary, byte_tokenizer, word_vocabulary, word_tokenizer, texts
):
    assert encode_all(byte_vocabulary, texts) == [
        reference_token_ids(byte_tokenizer, text) for text in texts
    ]
    assert encode_all(word_vocabulary, texts) == [
        reference_token_ids(word_tokenizer, text) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    expected = reference_token_ids(Tokenizer.from_str(json.dumps(config)), "a b, a b")
    assert encode_all(Vocabulary(spark, "other.json", tmp_path), ["a b, a b"]) == [
        expected
    ]


@given(
    st.lists(repeated_texts, min_size=1, max_size=5).map("".join),
    st.sampled_from([40, 333, 1000]),
)
@settings(deadline=None, database=None, max_examples=150)
def test_concatenated_chunks_match_full_text_encoding(
    byte_vocabulary, byte_tokenizer, text, leaf_bytes
):
    leaves = bpe.split_into_leaves(text.encode(), leaf_bytes)
    assert max(map(len, leaves)) <= leaf_bytes
    encoded = [np.array(ids, np.int32) for ids in encode_all(byte_vocabulary, leaves)]
    assert bpe.concatenate(encoded, byte_vocabulary).tolist() == reference_token_ids(
        byte_tokenizer, text
    )


def test_concatenate_handles_tokens_spanning_character_boundaries(
    byte_vocabulary, byte_tokenizer
):
    # The vocabulary merges the last byte of these characters with the first byte of the next.
    for character in (
        bytes([0xE6, middle_byte, 0xB6]).decode() for middle_byte in range(0x80, 0xC0)
    ):
        chunks = [character * 300, character + " and so on" * 100]
        encoded = [
            np.array(ids, np.int32) for ids in encode_all(byte_vocabulary, chunks)
        ]
        merged_ids = bpe.concatenate(encoded, byte_vocabulary)
        assert merged_ids.tolist() == reference_token_ids(
            byte_tokenizer, "".join(chunks)
        )


def test_edge_case_rows_round_trip_through_chunked_encoding(
    spark, byte_vocabulary, byte_tokenizer
):
    encoded_df = bpe.encode(
        documents(spark, make_edge_case_rows()), byte_vocabulary, 600, and_decode=True
    )
    assert collect_sorted_rows(encoded_df) == in_order(
        (doc_id, reference_token_ids(byte_tokenizer, text), text or "")
        for doc_id, text in make_edge_case_rows()
    )
    assert bpe.decode(
        bpe.encode(documents(spark, []), byte_vocabulary), byte_vocabulary
    ).isEmpty()


def test_duplicate_long_rows_are_reassembled_in_multiple_partitions(
    spark, setting, byte_vocabulary, byte_tokenizer
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = generate_text(1, 400)
    duplicates_df = documents(spark, [(None, text)] * 60).repartition(12)
    encoded_df = bpe.encode(duplicates_df, byte_vocabulary, 600)
    rows = encoded_df.select("token_ids", F.spark_partition_id()).collect()
    assert [ids for ids, _ in rows] == [reference_token_ids(byte_tokenizer, text)] * 60
    assert len({partition_id for _, partition_id in rows}) > 2


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, byte_vocabulary, byte_tokenizer
):
    rng = np.random.default_rng(0)
    sequences = [*rng.integers(256, size=(200, 6)).tolist(), list(range(50_300)), []]
    tokens_df = make_df(
        spark,
        "n int, token_ids array<int>",
        enumerate([*sequences, None, [None, -1, 64]]),
    )
    expected = [
        *byte_tokenizer.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]
    assert collect_sorted_rows(
        bpe.decode(tokens_df, byte_vocabulary), "n", "decoded"
    ) == list(enumerate(expected))


def test_bpe_encode_requires_byte_level_vocabulary(spark, word_vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), word_vocabulary)


def test_sample_digests_and_counts_match_reference_tokenizer(
    spark, sample_dir, byte_tokenizer
):
    docs = sorted(load_sample_documents(sample_dir))
    rows = [
        (doc_id, text, reference_token_ids(byte_tokenizer, text))
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(queries.encode_and_decode(spark, sample_dir)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in rows
    ]
    assert collect_sorted_rows(queries.count_document_tokens(spark, sample_dir)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512, False)
        for doc_id, text, ids in rows
    ]


def test_cache_stores_one_entry_per_text_and_tokenizer(
    spark, tmp_path, byte_vocabulary, byte_tokenizer, word_vocabulary, word_tokenizer
):
    def run_and_get_cache_size(rows, vocabulary, tokenizer, cached):
        assert collect_sorted_rows(
            count_tokens(documents(spark, rows), vocabulary, tmp_path)
        ) == in_order(
            (
                doc_id,
                len((text or "").encode()),
                len(reference_token_ids(tokenizer, text)),
                (text or "") in cached,
            )
            for doc_id, text in rows
        )
        return spark.read.parquet(str(tmp_path)).count()

    initial_texts = {text or "" for _, text in make_edge_case_rows()}
    next_batch = [(1, "One"), (2, "Two"), (3, "Two"), (4, None)]
    assert run_and_get_cache_size(
        make_edge_case_rows(), byte_vocabulary, byte_tokenizer, cached=()
    ) == len(initial_texts)
    assert (
        run_and_get_cache_size(
            next_batch, byte_vocabulary, byte_tokenizer, cached=initial_texts
        )
        == len(initial_texts) + 1
    )
    assert (
        run_and_get_cache_size(next_batch, word_vocabulary, word_tokenizer, cached=())
        == len(initial_texts) + 4
    )
    assert (
        run_and_get_cache_size([], word_vocabulary, word_tokenizer, cached=())
        == len(initial_texts) + 4
    )


def test_cached_count_is_reused_for_texts_equal_after_normalization(
    spark, tmp_path, byte_vocabulary
):
    fake_entries = [(hashlib.sha256(b"two words").digest(), 99)] * 2
    cache_df = make_df(spark, "digest binary, n_tokens bigint", fake_entries)
    cache_df.write.parquet(f"{tmp_path}/tokenizer={byte_vocabulary.version}")
    docs_df = documents(spark, [(1, "TWO WORDS"), (2, "Two words")])
    counts_df = count_tokens(docs_df, byte_vocabulary, tmp_path, normalize=F.lower)
    assert collect_sorted_rows(counts_df) == [(1, 9, 99, True), (2, 9, 99, True)]
