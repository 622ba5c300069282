"""Detection of documents that contain a benchmark item, either verbatim or paraphrased.

Documents and items are embedded in one latent semantic space. Each corpus window of two adjacent
passages is compared with the item windows by cosine similarity, which tolerates substituted,
deleted and reordered words. The text around each candidate is then verified against the item's words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from briefsmith.functions.barrier import optimizer_barrier
from briefsmith.llm import batches, latent
from briefsmith.llm.columns import (
    long_id,
    other_columns,
    unnest_columns,
    utf8,
    nest_columns,
)
from briefsmith.llm.storage import stored
from briefsmith.llm.words import Pattern, WordHashes, hash_words
from briefsmith.runtime.bounded import broadcast_if_small

# Benchmark items are collected and broadcast in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20

_ITEM_BYTES = 128
_COSINES_PER_BATCH = 1 << 22
_MATCH_TYPE = pa.struct(
    {
        "contaminated": pa.bool_(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting candidate matches and classifying them as leaks.

    `least_cosine` is the minimum similarity for a full item window. It scales with the square root
    of the window length, as the similarity of a true match does. A leak shares a subsequence with
    the item, within a span of `span_factor` times the item's length, that covers `sure_overlap` of
    its words, or `answered_overlap` if the answer is also present. Both cases require at least
    `least_matched_words`, or every word of a shorter item. A match of `excerpt_words` consecutive
    words is also a leak. Items under `least_item_words` are skipped as too short to be evidence.
    `benchmark_share` is the weight of the items in the matrix whose SVD defines the latent space.
    """

    least_cosine: float = 0.6
    sure_overlap: float = 0.7
    answered_overlap: float = 0.5
    span_factor: float = 1.5
    least_matched_words: int = 10
    excerpt_words: int = 25
    least_item_words: int = 5
    closing_words: int = 3
    benchmark_share: float = 0.95
    shape: latent.SpaceConfig = latent.SpaceConfig()


class _Windows(NamedTuple):
    """Per-window arrays: unit vector, text index, starting word offset and word count."""

    vectors: np.ndarray
    text_no: np.ndarray
    start: np.ndarray
    n_words: np.ndarray


def _iter_windows(
    words: WordHashes, term_vectors: np.ndarray, config: latent.SpaceConfig
) -> Iterator[_Windows]:
    """Embed each pair of adjacent passages in a text. A single-passage text forms one window."""
    terms, offsets = latent.split_passages(words, config)
    text_no = batches.parent_indices(offsets)
    start = (np.arange(len(terms)) - offsets[text_no]) * config.passage_words
    n_words = np.minimum(
        np.diff(words.offsets)[text_no] - start, 2 * config.passage_words
    )
    has_next = n_words > config.passage_words
    step = _COSINES_PER_BATCH // term_vectors.shape[1]
    for first in range(0, len(terms), step):
        chunk = slice(first, first + step)
        sums = latent.project(terms[first : first + step + 1], term_vectors)
        sums[:-1] += sums[1:] * has_next[first : first + len(sums) - 1, None]
        window_idx = np.flatnonzero(has_next[chunk] | (start[chunk] == 0))
        vectors = sums[window_idx]
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
        yield _Windows(
            vectors,
            *(column[chunk][window_idx] for column in (text_no, start, n_words)),
        )


def _prepare_item_block(
    items: pa.Table, space: latent.LatentSpace, criteria: LeakCriteria
) -> dict:
    """Convert a block of benchmark items to plain arrays for broadcasting."""
    texts, answers = (
        hash_words(items[name].combine_chunks()) for name in ("content", "answer")
    )
    is_long_enough = np.diff(texts.offsets) >= criteria.least_item_words
    queries = []
    for windows in _iter_windows(texts, space.term_vectors, space.shape):
        vectors, item_no, start, n_words = (
            column[is_long_enough[windows.text_no]] for column in windows
        )
        thresholds = criteria.least_cosine * np.sqrt(
            n_words / (2 * space.shape.passage_words)
        )
        queries.append((vectors, item_no, start, thresholds.astype(np.float32)))
    ids = items["item_id"].to_pylist()
    return {
        "ids": ids,
        "texts": tuple(texts),
        "answers": tuple(answers),
        "queries": queries,
    }


class _Searcher:
    """Task-local search for each document's best match in one block of benchmark items."""

    def __init__(self, block: dict, term_vectors: np.ndarray, criteria: LeakCriteria):
        self._ids = block["ids"]
        self._queries = block["queries"]
        self._texts = WordHashes(*block["texts"])
        self._answers = WordHashes(*block["answers"])
        self._term_vectors = term_vectors
        self._criteria = criteria
        self._patterns: dict[int, Pattern] = {}

    def _hits(self, words: WordHashes) -> Iterator[tuple[int, int, int, float]]:
        """Yield candidates as (text index, item index, estimated word offset in the text, cosine)."""
        for windows in _iter_windows(words, self._term_vectors, self._criteria.shape):
            for vectors, item_no, item_start, thresholds in self._queries:
                step = _COSINES_PER_BATCH // max(len(vectors), 1)
                for first in range(0, len(windows.vectors), step):
                    cosines = windows.vectors[first : first + step] @ vectors.T
                    rows, columns = np.divmod(
                        np.flatnonzero(cosines >= thresholds), len(vectors)
                    )
                    offsets = windows.start[first + rows] - item_start[columns]
                    texts = windows.text_no[first + rows]
                    items = item_no[columns]
                    hits = texts, items, offsets, cosines[rows, columns]
                    yield from zip(*(column.tolist() for column in hits))

    def _regions(self, words: WordHashes) -> Iterator[list]:
        """Merge nearby hits into [text index, item index, first offset, last offset, max cosine]."""
        region = None
        window_words = 2 * self._criteria.shape.passage_words
        for text_no, item_no, offset, cosine in sorted(self._hits(words)):
            if (
                region
                and region[:2] == [text_no, item_no]
                and offset - region[2] <= 2 * window_words
            ):
                region[3:] = offset, max(region[4], cosine)
                continue
            if region:
                yield region
            region = [text_no, item_no, offset, offset, cosine]
        if region:
            yield region

    def _check(
        self, text: np.ndarray, item_no: int, first: int, last: int
    ) -> tuple | None:
        """Verify a region. Return (contaminated, overlap, answer_found), or None if too dissimilar."""
        criteria = self._criteria
        if item_no not in self._patterns:
            self._patterns[item_no] = Pattern(self._texts.of(item_no).tolist())
        item = self._patterns[item_no]
        span = math.ceil(criteria.span_factor * len(item))
        padding = span - len(item) + 2 * criteria.shape.passage_words
        start = max(first - padding, 0)
        end = max(last + len(item) + padding, 0)
        context = text[start:end].tolist()

        min_words = min(criteria.least_matched_words, len(item))
        n_required = max(min_words, criteria.answered_overlap * len(item))
        if item.common_subsequence(context) < min(n_required, criteria.excerpt_words):
            return None
        n_matched = item.closest_subsequence(context, span)
        is_excerpt = item.shares_run(context, criteria.excerpt_words)
        if n_matched < n_required and not is_excerpt:
            return None
        answer = (
            self._answers.of(item_no).tolist() or item.words[-criteria.closing_words :]
        )
        answer_found = Pattern(answer).shares_run(
            text[start : end + len(answer)].tolist(), len(answer)
        )
        has_high_overlap = n_matched >= criteria.sure_overlap * len(item)
        return (
            has_high_overlap or is_excerpt or answer_found,
            n_matched / len(item),
            answer_found,
        )

    def best_matches(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Return the best match for each text, or null if it has none."""
        words = hash_words(texts)
        best: dict[int, tuple] = {}
        for text_no, item_no, first, last, cosine in self._regions(words):
            if result := self._check(words.of(text_no), item_no, first, last):
                best[text_no] = max(
                    best.get(text_no, ()), (*result, item_no, round(cosine, 4))
                )
        rows = [best.get(text_no) for text_no in range(len(texts))]
        return pa.array(
            [row and (*row[:3], self._ids[row[3]], row[4]) for row in rows], _MATCH_TYPE
        )


def _blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks of about `block_bytes`."""
    items = items.distinct()
    item_bytes = F.octet_length("content") + F.octet_length("answer") + _ITEM_BYTES
    n_blocks = items.agg(F.zeroifnull(F.sum(item_bytes))).first()[0] // block_bytes + 1
    block = F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks))
    return [items.where(block == block_no) for block_no in range(n_blocks)]


def _best_match(
    block: DataFrame, space: latent.LatentSpace, criteria: LeakCriteria
) -> Column:
    """Broadcast one block of items and return a column with its best match for `content`."""
    items = block.toArrow().sort_by("item_id", null_placement="at_start")
    prepared = _prepare_item_block(items, space, criteria)
    block_bc = block.sparkSession.sparkContext.broadcast((prepared, space.term_vectors))

    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def search(texts: pa.Array) -> pa.Array:
        searcher = _Searcher(*block_bc.value, criteria)
        return pa.concat_arrays(
            [searcher.best_matches(chunk) for chunk in batches.slice_by_bytes(texts)]
        )

    return optimizer_barrier(search("content")).alias("match")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    answer: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `contaminated` and the best match's `overlap`, `answer_found`, `item_id` and `cosine`.

    `benchmark` must have `item_id` and `text`, and `answer` optionally names its answer column. An
    item with no answer is treated as a completion task, with its final words as the answer.
    `overlap` is the fraction of the item's words in the common subsequence. The best match is the
    maximum over the added columns, in order, so ties go to the higher `item_id`. The four match
    columns are null if no item is similar enough. Documents are scanned twice to fit the latent
    space, and once per block of items.

    Null or empty text never matches, on either side. Each document row is evaluated on its own
    text, regardless of its id. Items are deduplicated, and items with a null id still match. An
    empty benchmark flags nothing, and empty `docs` produces an empty DataFrame.
    """
    answers = utf8(answer) if answer else F.lit(b"")
    items = benchmark.select(
        long_id("item_id"), utf8().alias("content"), answers.alias("answer")
    )
    corpus = docs.select(utf8().alias("content"))
    weighted_sources = [
        (corpus, 1 - criteria.benchmark_share),
        (items, criteria.benchmark_share),
    ]
    space = latent.fit_space(weighted_sources, criteria.shape)
    *earlier_blocks, last_block = _blocks(items, block_bytes)

    row = F.struct(*other_columns(docs, _MATCH_TYPE.names)).alias("row")
    digest = F.sha2("content", 256).alias("digest")
    texts = docs.select(row, utf8().alias("content"))
    matched = texts.select("row", digest, _best_match(last_block, space, criteria))
    if earlier_blocks:
        # Workers hold one block at a time, so scan the other blocks separately and store only matches.
        scans = (
            corpus.select(digest, _best_match(block, space, criteria))
            for block in earlier_blocks
        )
        earlier_matches = reduce(
            DataFrame.union, (stored(scan.dropna()) for scan in scans)
        )
        best_by_digest = broadcast_if_small(
            earlier_matches.groupBy("digest").agg(F.max("match").alias("earlier"))
        )
        matched = matched.join(best_by_digest, "digest", "left")
        matched = matched.withColumn("match", F.greatest("match", "earlier"))
    flattened = matched.select("row.*", "match.*")
    return flattened.withColumn(
        "contaminated", F.coalesce("contaminated", F.lit(False))
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that `find_leaks` flags as contaminated, preserving the input columns."""
    return unnest_columns(
        find_leaks(nest_columns(docs), benchmark, criteria).where("NOT contaminated"),
        like=docs,
    )
