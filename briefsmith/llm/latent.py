"""Latent semantic analysis of passages: TF-IDF reduced by a distributed randomised SVD.

Texts are split into passages of a fixed word count. Feature hashing maps words to a fixed number of
terms, so no vocabulary is stored and no word is dropped. With A as the passage-term matrix, the
SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011):

1. The first pass accumulates the sketch A'G for a sparse random sign matrix G, and counts the
   passages containing each term. IDF weights scale whole sketch rows, so they can be applied later.
2. An orthonormal basis Q of the sketch approximately spans the leading right singular vectors.
3. The second pass accumulates (AQ)'(AQ), whose eigenvectors rotate Q into those singular vectors.

Both passes scan every passage. The driver collects a terms-by-rank matrix regardless of input size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from briefsmith.llm import batches
from briefsmith.llm.hashing import mix
from briefsmith.llm.words import WordHashes, hash_words
from briefsmith.runtime.session import parallelism

_SIGNS_PER_PASSAGE = 4
_PASSAGES_PER_STEP = 256
_NUMBERS_PER_PART = 1 << 13
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class SpaceConfig:
    """Dimensions of a latent space. `n_terms` must not exceed 2**31."""

    passage_words: int = 16
    n_terms: int = 1 << 15
    rank: int = 192
    oversampling: int = 16

    @property
    def n_sketched(self) -> int:
        """Number of columns in the sketch."""
        return self.rank + self.oversampling


class Passages(NamedTuple):
    """One row of term ids per passage, padded with `n_terms`, and the row offsets of each text."""

    terms: np.ndarray
    offsets: np.ndarray


class LatentSpace(NamedTuple):
    """A fitted space. `term_vectors` has one IDF-weighted row per term, then a zero padding row."""

    shape: SpaceConfig
    idf: np.ndarray
    singular_values: np.ndarray
    term_vectors: np.ndarray


def split_passages(words: WordHashes, config: SpaceConfig) -> Passages:
    """Split texts into consecutive passages, deduplicating terms in each so that none dominates."""
    n_words = np.diff(words.offsets)
    n_passages = -(-n_words // config.passage_words)
    terms = (words.hashes >> np.uint64(32)) * np.uint64(config.n_terms) >> np.uint64(32)
    pad_indices = np.repeat(
        words.offsets[1:], n_passages * config.passage_words - n_words
    )
    padded = np.insert(terms.astype(np.int32), pad_indices, config.n_terms)
    rows = np.sort(padded.reshape(-1, config.passage_words), axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = config.n_terms
    return Passages(rows, batches.sizes_to_offsets(n_passages))


def project(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors of each passage, in chunks small enough to fit in the CPU cache."""
    sums = np.zeros((len(terms), term_vectors.shape[1]), np.float32)
    for start in range(0, len(terms), _PASSAGES_PER_STEP):
        chunk = slice(start, start + _PASSAGES_PER_STEP)
        for column in terms[chunk].T:
            sums[chunk] += term_vectors.take(column, axis=0)
    return sums


def _sum_over_passages(
    texts: DataFrame,
    config: SpaceConfig,
    make_zeros: Callable[[], np.ndarray],
    update: Callable,
) -> np.ndarray:
    """Accumulate per-task totals with `update(total, terms)`, then sum them part by part."""
    total = make_zeros()
    dtype = total.dtype

    def serialize(offsets: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
        values = [zstandard.compress(part.tobytes(), 1) for part in parts]
        return pa.record_batch(
            {"part": pa.array(offsets, pa.int64()), "values": values}
        )

    def deserialize(values: pa.Scalar) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(values.as_py()), dtype)

    def sum_partition(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = make_zeros()
        for batch in batches.pieces(batch_iter, "content"):
            update(
                partial_sum, split_passages(hash_words(batch["content"]), config).terms
            )
        if partial_sum.any():
            starts = list(range(0, partial_sum.size, _NUMBERS_PER_PART))
            yield serialize(starts, np.split(partial_sum.reshape(-1), starts[1:]))

    def merge_sums(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, runs in groupby(
            batches.iter_key_runs(batch_iter, "part"), itemgetter(0)
        ):
            yield serialize(
                [part], [sum(deserialize(x) for _, run in runs for x in run["values"])]
            )

    # Each task shuffles a full-size partial sum, so scale the task count with cores, not files.
    schema = "part bigint, values binary"
    n_tasks = _TASKS_PER_CORE * parallelism(texts.sparkSession)
    sums = texts.select("content").coalesce(n_tasks).mapInArrow(sum_partition, schema)
    parts = (
        sums.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(merge_sums, schema)
    )
    for start, values in zip(*parts.toArrow().columns):
        total.reshape(-1)[start.as_py() :][:_NUMBERS_PER_PART] = deserialize(values)
    return total


class _Sketch(NamedTuple):
    """The passage count, plus each term's passage frequency and row of A'G."""

    n_passages: int
    frequencies: np.ndarray
    rows: np.ndarray


def _compute_sketch(texts: DataFrame, config: SpaceConfig) -> _Sketch:
    """Accumulate passage counts (column 0) and the sketch (other columns) in a single pass."""
    width = config.n_sketched + 1
    # Give each of a passage's random signs a disjoint column range so that they cannot cancel out.
    bounds = np.linspace(1, width, _SIGNS_PER_PASSAGE + 1).astype(int)

    def update(total: np.ndarray, terms: np.ndarray) -> None:
        total[:-1, 0] += np.bincount(terms.reshape(-1), minlength=len(total))[:-1]
        total[-1, 0] += len(terms)
        # Seed each row of G from the passage's terms so the result is independent of partitioning.
        seeds = mix(terms.astype(np.uint64)).sum(axis=1)
        row_offsets = terms * np.int64(width)
        for sign_index, (start, end) in enumerate(pairwise(bounds)):
            bits = (mix(seeds, sign_index) >> np.uint64(1)).astype(np.int64)
            flat_indices = row_offsets + (start + (bits >> 1) % (end - start))[:, None]
            signs = np.repeat(2 * (bits & 1) - 1, config.passage_words)
            np.add.at(total.reshape(-1), flat_indices.reshape(-1), signs)

    make_zeros = partial(np.zeros, (config.n_terms + 1, width), np.int64)
    total = _sum_over_passages(texts, config, make_zeros, update)
    return _Sketch(total[-1, 0], total[:-1, 0], total[:-1, 1:])


def _compute_gram_matrix(
    texts: DataFrame, config: SpaceConfig, term_vectors: np.ndarray
) -> np.ndarray:
    broadcast_vectors = texts.sparkSession.sparkContext.broadcast(term_vectors)
    width = term_vectors.shape[1]

    def update(total: np.ndarray, terms: np.ndarray) -> None:
        projected = project(terms, broadcast_vectors.value)
        total += projected.T @ projected

    gram = _sum_over_passages(texts, config, lambda: np.zeros((width, width)), update)
    broadcast_vectors.destroy()
    return gram


def _as_term_vectors(idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return np.pad((idf[:, None] * basis).astype(np.float32), ((0, 1), (0, 0)))


def fit_space(
    corpora: Sequence[tuple[DataFrame, float]], config: SpaceConfig = SpaceConfig()
) -> LatentSpace:
    """Fit one latent space to several (DataFrame, share) pairs with UTF-8 `content`.

    Each corpus is scaled so that its squared TF-IDF weights sum to its share of the matrix, which
    lets a small corpus influence the space alongside a huge one. IDF weights all passages equally.
    """
    sketches = [_compute_sketch(texts, config) for texts, _ in corpora]
    n_passages = sum(sketch.n_passages for sketch in sketches)
    idf = np.log(
        (n_passages + 2) / (sum(sketch.frequencies for sketch in sketches) + 1)
    )
    squared_norms = [max(sketch.frequencies @ idf**2, 1e-12) for sketch in sketches]
    weights = [
        share / squared_norm for (_, share), squared_norm in zip(corpora, squared_norms)
    ]
    merged_sketch = sum(
        np.sqrt(weight) * sketch.rows for weight, sketch in zip(weights, sketches)
    )
    del sketches
    basis = np.linalg.qr((idf[:, None] * merged_sketch).astype(np.float32)).Q

    weighted_basis = _as_term_vectors(idf, basis)
    gram = sum(
        w * _compute_gram_matrix(texts, config, weighted_basis)
        for w, (texts, _) in zip(weights, corpora)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_k = slice(-1, -config.rank - 1, -1)
    term_vectors = weighted_basis @ eigenvectors[:, top_k].astype(np.float32)
    return LatentSpace(config, idf, np.sqrt(eigenvalues[top_k].clip(0)), term_vectors)
