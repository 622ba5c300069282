"""Byte-level BPE tokenization for texts of any length, using tree concatenation.

A long text is recursively halved, ignoring word boundaries, and the leaves are encoded in separate
tasks. Adjacent results are then merged bottom-up. A split only affects nearby tokens, so each merge
re-encodes a window around the split point, doubling it until its outer quarters match the existing
tokens on both sides.

The result is exact. A token sequence is the BPE encoding of its bytes if every adjacent pair is,
and pre-tokenization depends only on a few characters on either side. Once the window matches each
side over more than that context, every pair in the spliced sequence comes from a valid encoding.
"""

from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefsmith.llm import batches
from briefsmith.llm.columns import long_id, utf8
from briefsmith.llm.vocabulary import PIECE_BYTES, Vocabulary

LEAF_BYTES = 32 << 10

# Context that pre-tokenization depends on: five characters of up to four bytes each.
_SPLIT_REACH = 20
_LEAF_SCHEMA = "tree bigint, doc_id bigint, leaf_no int, content binary"


def split_into_leaves(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively halve UTF-8 text at character boundaries until no leaf exceeds `leaf_bytes`."""
    middle = len(text) // 2
    while middle and batches.is_continuation_byte(text[middle]):
        middle -= 1
    if len(text) <= leaf_bytes or not middle:
        return [text]
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def _splice(
    ids: np.ndarray, split_idx: int, radius: int, vocabulary: Vocabulary
) -> np.ndarray | None:
    """Re-encode `radius` tokens on each side of the split. Return None if that is too narrow."""
    first = max(split_idx - radius, 0)
    last = min(split_idx + radius, len(ids))
    data, offsets = batches.buffers(vocabulary.spellings(ids[first:last]))
    # Tokens may end mid-character. Align the window to characters, allowing it to shrink only slightly.
    boundaries = first + np.flatnonzero(
        ~batches.is_continuation_byte(data[offsets[:-1]])
    )
    start = boundaries[0]
    end = last if last == len(ids) else boundaries[-1]
    if max(start - first, last - end) > radius // 4:
        return None
    text = data[offsets[start - first] : offsets[end - first]].tobytes()
    window, _ = vocabulary.encode(pa.array([text]))
    margin = radius // 2
    left_matches = start == 0 or np.array_equal(
        window[:margin], ids[start : start + margin]
    )
    right_matches = end == len(ids) or np.array_equal(
        window[-margin:], ids[end - margin : end]
    )
    if not (left_matches and right_matches):
        return None
    return np.concatenate([ids[:start], window, ids[end:]])


def concatenate(leaves: list[np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    """Merge the token ids of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left, right = (
        concatenate(half, vocabulary) for half in (leaves[:middle], leaves[middle:])
    )
    ids = np.concatenate([left, right])
    radius = 4 * (_SPLIT_REACH + vocabulary.longest_addition)
    while (merged := _splice(ids, len(left), radius, vocabulary)) is None:
        radius *= 2
    return merged


class _Encoder:
    """The `mapInArrow` encoding steps. `whole_texts` and `join` share the output `schema`."""

    def __init__(self, vocabulary: Vocabulary, leaf_bytes: int, and_decode: bool):
        self._vocabulary = vocabulary
        self._leaf_bytes = leaf_bytes
        self._decodes = and_decode
        self.schema = (
            "doc_id bigint, token_ids array<int>" + ", decoded string" * and_decode
        )

    def _result(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> pa.RecordBatch:
        decoded = (
            {"decoded": self._vocabulary.decode(token_ids)} if self._decodes else {}
        )
        return pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids} | decoded)

    def whole_texts(
        self, batch_iter: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.pieces(batch_iter, "content", PIECE_BYTES):
            token_ids = batches.to_list_array(
                *self._vocabulary.encode(chunk["content"])
            )
            yield self._result(chunk["doc_id"], token_ids)

    def split(self, batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches.pieces(batch_iter, "content"):
            leaves = pa.array(
                [
                    split_into_leaves(text.as_py(), self._leaf_bytes)
                    for text in chunk["content"]
                ]
            )
            offsets = leaves.offsets.to_numpy()
            parent_idx = batches.parent_indices(offsets)
            leaf_numbers = pa.array(
                np.arange(len(parent_idx)) - offsets[parent_idx], pa.int32()
            )
            keys = chunk.select(["tree", "doc_id"]).take(parent_idx)
            yield keys.append_column("leaf_no", leaf_numbers).append_column(
                "content", leaves.values
            )

    def leaves(self, batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches.pieces(batch_iter, "content", PIECE_BYTES):
            ids = batches.to_binary_array(*self._vocabulary.encode(chunk["content"]))
            yield chunk.drop_columns("content").append_column("content", ids)

    def join(self, batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = batches.pieces(batch_iter, "content", PIECE_BYTES)
        sorted_rows = (
            leaf for chunk in chunks for leaf in zip(*chunk.to_pydict().values())
        )
        for (_, doc_id), tree_rows in groupby(sorted_rows, itemgetter(0, 1)):
            leaves, n_copies = {}, 0
            # Duplicate input rows repeat every leaf, and each copy needs its own output row.
            for *_, leaf_no, ids in tree_rows:
                leaves[leaf_no] = np.frombuffer(ids, np.int32)
                n_copies += leaf_no == 0
            merged = pa.array([concatenate(list(leaves.values()), self._vocabulary)])
            yield from repeat(
                self._result(pa.array([doc_id], pa.int64()), merged), n_copies
            )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int = LEAF_BYTES,
    and_decode: bool = False,
) -> DataFrame:
    """Return `doc_id` and `token_ids` per row, matching the tokenizer library on the full text.

    Texts of at most `leaf_bytes` fit in one leaf and are encoded without a shuffle. With
    `and_decode`, the same tasks also add the output of `decode`, avoiding a second transfer of ids.

    Null or empty text yields no tokens. Duplicate rows and rows with a null id each get a result.
    Other columns are ignored, and empty input produces an empty DataFrame.
    """
    if not vocabulary.is_byte_level:
        raise ValueError(
            "Joining halves needs byte-level BPE, whose ids spell out the text"
        )
    encoder = _Encoder(vocabulary, leaf_bytes, and_decode)
    texts = docs.select(long_id(), utf8().alias("content"))
    is_leaf = F.octet_length("content") <= leaf_bytes
    # Salt the tree key with the partition id, so duplicates of a row do not all go to one task.
    encoded_long_texts = (
        texts.filter(~is_leaf)
        .withColumn("tree", F.xxhash64("doc_id", "content", F.spark_partition_id()))
        .mapInArrow(encoder.split, _LEAF_SCHEMA)
        .repartition("tree", "leaf_no")
        .mapInArrow(encoder.leaves, _LEAF_SCHEMA)
        .repartition("tree")
        .sortWithinPartitions("tree", "doc_id", "leaf_no")
        .mapInArrow(encoder.join, encoder.schema)
    )
    return (
        texts.filter(is_leaf)
        .mapInArrow(encoder.whole_texts, encoder.schema)
        .union(encoded_long_texts)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a new `decoded` column, including special tokens.

    A null list is treated as empty. Null and out-of-vocabulary ids are skipped.
    """

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    token_ids = F.coalesce(
        F.col("token_ids").cast("array<int>"), F.array().cast("array<int>")
    )
    return encoded.withColumn("decoded", decode_ids(token_ids))
