"""Vectorized variational inference of topic mixtures for a task's bag-of-words documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_TOLERANCE = 1e-3
_LEAST_LIKELIHOOD = 1e-100
# A block's topic weights are read on every iteration, so they should fit in the CPU cache.
_WORDS_PER_BLOCK = 1 << 13
_BAG_OVERHEAD = 12
_BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6)


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma as the asymptotic series at x + 6, minus six recurrence terms in pairs."""
    shifted = x + 6
    result, inverse = np.log(shifted), 1 / shifted
    inverse_squared, series = inverse * inverse, 0.0
    for n in range(len(_BERNOULLI), 0, -1):
        series += _BERNOULLI[n - 1] / (2 * n)
        series *= inverse_squared
    result -= series
    result -= 0.5 * inverse
    pair_product = x + 5
    pair_sum = pair_product + x
    pair_product *= x
    result -= pair_sum / pair_product
    for step in (4, 2):
        pair_product += step
        result -= pair_sum / pair_product
    # Match MLlib, whose series starts at 49 and is low by up to 3e-9, enough to affect the weights.
    shifted = np.maximum(x, x - np.floor(x) + 49)
    shifted *= shifted
    result -= (1 / 60) / (shifted * shifted)
    return result


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of `digamma`."""
    shifted = x + 6
    series = sum(
        bernoulli / shifted ** (2 * n + 1) for n, bernoulli in enumerate(_BERNOULLI, 1)
    )
    return (
        1 / shifted
        + 0.5 / shifted**2
        + series
        + sum(1 / (x + step) ** 2 for step in range(6))
    )


def expected_logs(alpha: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(alpha), for each row of `alpha`."""
    return digamma(alpha) - digamma(alpha.sum(axis=-1, keepdims=True))


def pack_bags(features: pa.Array, known: np.ndarray | None = None) -> pa.Array:
    """Encode each list of feature ids as a binary bag of words: int32 (feature, count) pairs.

    If the boolean mask `known` is given, features outside it are dropped.
    """
    feature_ids = features.flatten().to_numpy()
    keys = (
        np.repeat(np.arange(len(features)), np.diff(features.offsets)) << 32
        | feature_ids
    )
    keys, counts = np.unique(
        keys if known is None else keys[known[feature_ids]], return_counts=True
    )
    pairs = np.column_stack([keys & 0xFFFFFFFF, counts]).astype(np.int32)
    offsets = (8 * np.searchsorted(keys >> 32, np.arange(len(features) + 1))).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(pairs.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(features), buffers)


@dataclass(frozen=True)
class Bags:
    """Bags of words, stored as slices of `features` and `counts` set by `starts` and `lengths`."""

    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Bags":
        """Decode the output of `pack_bags`."""
        packed = packed.cast(pa.large_binary())
        _, offsets, data = packed.buffers()
        bounds = np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1]
        pairs = np.frombuffer(data[bounds[0] : bounds[-1]], np.int32)
        starts = (bounds[:-1] - bounds[0]) // 8
        lengths = np.diff(bounds) // 8
        return cls(
            starts, lengths, pairs[::2].astype(np.intp), pairs[1::2].astype(np.float64)
        )

    def _blocks(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of similar-length rows with their padded features and zero-padded counts."""
        rows = rows[np.argsort(-self.lengths[rows], kind="stable")]
        while len(rows):
            columns = np.arange(self.lengths[rows[0]])
            block, rows = np.split(
                rows, [_WORDS_PER_BLOCK // (len(columns) + _BAG_OVERHEAD) + 1]
            )
            indices = self.starts[block, None] + columns
            counts = self.counts.take(indices, mode="clip") * (
                columns < self.lengths[block, None]
            )
            yield block, self.features.take(indices, mode="clip"), counts

    def mixtures(
        self, weights: np.ndarray, prior: np.ndarray, initial_gamma: np.ndarray
    ) -> np.ndarray:
        """Infer each bag's Dirichlet parameters over topics (gamma), or zeros for an empty bag.

        `weights` has shape (features, topics). Each bag starts from `initial_gamma` and converges
        independently. Once half of a block has converged, its remaining bags are regrouped with
        other unconverged ones.
        """
        result = initial_gamma * (self.lengths > 0)[:, None]
        unconverged = self.lengths > 0
        mean_weights = np.full(len(prior), 1 / len(prior))
        while unconverged.any():
            for rows, features, counts in self._blocks(np.flatnonzero(unconverged)):
                block_weights = _gather_weights(weights, features)
                gamma = result[rows]
                active = unconverged[rows]
                while 2 * np.count_nonzero(active) > len(rows):
                    proportions, ratios = _explain(block_weights, counts, gamma)
                    prev_gamma = gamma
                    gamma = (
                        prior
                        + proportions * (block_weights @ ratios[..., None])[..., 0]
                    )
                    converged = np.flatnonzero(
                        active
                        & (np.abs(gamma - prev_gamma) @ mean_weights <= _TOLERANCE)
                    )
                    result[rows[converged]], active[converged] = gamma[converged], False
                result[rows[active]], unconverged[rows] = gamma[active], active
        return result

    def topic_counts(
        self, weights: np.ndarray, mixtures: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected counts by feature and topic, weighting bags by `sample_weights`."""
        totals = np.zeros(weights.shape[::-1])
        for rows, features, counts in self._blocks(np.flatnonzero(self.lengths)):
            block_weights = _gather_weights(weights, features)
            proportions, ratios = _explain(
                block_weights, counts * sample_weights[rows, None], mixtures[rows]
            )
            for total, proportion in zip(totals, proportions.T):
                np.add.at(
                    total, features.ravel(), (ratios * proportion[:, None]).ravel()
                )
        return totals.T * weights


def _gather_weights(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Gather a block's weights into an array of shape (bags, topics, words)."""
    return weights.take(features, axis=0).transpose(0, 2, 1).copy()


def _explain(
    weights: np.ndarray, counts: np.ndarray, mixtures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bag's unnormalized topic proportions and each word's count / likelihood."""
    proportions = np.exp(digamma(mixtures))
    return proportions, counts / (
        (proportions[:, None] @ weights)[:, 0] + _LEAST_LIKELIHOOD
    )
