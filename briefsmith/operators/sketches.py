"""Task-local pruning of nearest-neighbor candidates using PCA projections (sketches).

The distance between two sketches is a lower bound on the distance between their vectors. A point
whose lower bound exceeds a query's current k-th distance can be pruned without changing the result.
"""

import math
from collections.abc import Iterator

import numpy as np

from briefsmith.operators import cells, vectors

_WIDTH_PER_AXIS = 6
_MOST_FITTED_ROWS = 2048
_GUESSES_PER_HIT = 4
_QUERIES_PER_SHORTLIST = 64
_LONGEST_SHORTLIST = 8192

# With fewer queries or pairs, or more dimensions, fitting the PCA costs more than it saves.
_LEAST_QUERIES = 512
_LEAST_PAIRS = 1 << 23
_WIDEST = 768


class _Sketches:
    """PCA projections of `points`. A poor fit slows the search but does not reduce recall."""

    def __init__(self, points: np.ndarray):
        dim = points.shape[1]
        n_axes = math.ceil(points.shape[1] / _WIDTH_PER_AXIS)
        sample = points[:: len(points) // _MOST_FITTED_ROWS + 1]
        centered = np.nan_to_num(
            sample - sample.mean(axis=0, dtype=float), posinf=0, neginf=0
        )
        self.axes = np.linalg.eigh(centered.T @ centered)[1][:, -n_axes:].astype(
            np.float32
        )
        self._points, self._sketches = points, points @ self.axes
        self._norms = vectors.squared_norms(self._sketches)
        self._largest = vectors.squared_norms(points).max() + np.finfo(np.float32).tiny
        # Rounding error bound for two sketches and their distance, relative to the squared norm.
        self._error_rate = 4 * math.sqrt(n_axes) * (dim + 2) * np.finfo(np.float32).eps

    def shortlist(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return sorted candidate indices covering each query's `k` nearest points and any ties."""
        projected = queries @ self.axes
        scores = (-2 * projected) @ self._sketches.T
        scores += self._norms
        # Seed the bounds with the nearest sketch in each chunk of points, a likely neighbor.
        step = max(len(self._points) // (_GUESSES_PER_HIT * k), 1)
        starts = range(0, len(self._points), step)
        seed_indices = np.unique(
            [i + scores[:, i : i + step].argmin(axis=1) for i in starts]
        )
        bounds = vectors.nearest_rows(queries, self._points[seed_indices], k)[1][:, -1]
        errors = self._error_rate * (vectors.squared_norms(queries) + self._largest)
        thresholds = (bounds + errors - vectors.squared_norms(projected)).astype(
            scores.dtype
        )
        return np.flatnonzero(~(scores > thresholds[:, None]).all(axis=0))


def _generate_candidates(
    queries: np.ndarray, points: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and candidate indices for each group of similar queries that prunes well.

    Vectors with equal variance on all axes prune poorly. Stops early once most queries do so.
    """
    sketches = _Sketches(points)
    failure_budget = 2 * _QUERIES_PER_SHORTLIST
    cell_ids = cells.divide(queries @ sketches.axes, fineness=1)
    for cell_id in range(cell_ids.max() + 1):
        members = np.flatnonzero(cell_ids == cell_id)
        for group in np.array_split(
            members, math.ceil(len(members) / _QUERIES_PER_SHORTLIST)
        ):
            candidates = sketches.shortlist(queries[group], k)
            is_selective = len(candidates) <= min(len(points) / 2, _LONGEST_SHORTLIST)
            failure_budget += len(group) if is_selective else -len(group)
            if is_selective:
                yield group, candidates
            elif failure_budget < 0:
                return


def nearest_rows(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as `vectors.nearest_rows`, pruning candidates with sketches first."""
    n_pairs = len(queries) * len(points)
    dim = points.shape[1]
    if len(queries) < _LEAST_QUERIES or n_pairs < _LEAST_PAIRS or dim > _WIDEST:
        return vectors.nearest_rows(queries, points, k)
    k = min(k, len(points))
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    is_pending = np.ones(len(queries), bool)
    for group, candidates in _generate_candidates(queries, points, k):
        positions, distances[group] = vectors.nearest_rows(
            queries[group], points[candidates], k
        )
        indices[group], is_pending[group] = candidates[positions], False
    for chunk in cells.runs(np.flatnonzero(is_pending)):
        indices[chunk], distances[chunk] = vectors.nearest_rows(
            queries[chunk], points, k
        )
    return indices, distances
