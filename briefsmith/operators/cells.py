"""Task-local nearest-neighbor search that prunes cells (clusters of vectors) by distance bounds.

Consider the axis from an origin near the query to a cell's centroid. All points in the cell project
beyond a known margin on that axis, so the query's distance to the margin along the axis is a lower
bound on its distance to any of them. The cell is pruned if this lower bound exceeds the distances
to the query's current neighbors.

Neighbors rarely lie exactly along the axis, so in high dimensions scaling the search radius by a
fraction, `reach`, still finds nearly all of them. A `reach` of 1 gives an exact search.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from briefsmith.operators import vectors

_FLOAT_TOLERANCE = 1e-9
_REFINEMENT_ITERATIONS = 3
_INITIAL_PROBE_CELLS = 3
_ROWS_PER_BATCH = 1024

# A query that needs more than this fraction of a block falls back to a full scan, which is faster.
_MAX_CELL_SCAN_FRACTION = 0.3


class SearchResult(NamedTuple):
    """Query index, point index and squared distance per hit, plus the number of pairs compared."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray
    n_pairs: int


def margins(
    points: np.ndarray, cell: np.ndarray, origins: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute the pruning margin for each origin and cell.

    Entry [i, j] is the minimum of d(p, origin i)**2 - d(p, centroid j)**2 over points p in cell j.
    """
    min_margins = np.full((len(origins), len(centroids)), np.inf)
    for members in _group_indices_by_cell(cell):
        cell_id = cell[members[0]]
        for batch in runs(members):
            to_centroid = vectors.squared_norms(points[batch] - centroids[cell_id])
            differences = (
                vectors.squared_distances(points[batch], origins) - to_centroid[:, None]
            )
            min_margins[:, cell_id] = np.minimum(
                min_margins[:, cell_id], differences.min(axis=0)
            )
    return min_margins


class CellPartition(NamedTuple):
    """Cell centroids and their `margins` relative to a set of origins."""

    origins: np.ndarray
    centers: np.ndarray
    margins: np.ndarray

    def within(
        self, queries: np.ndarray, bounds: np.ndarray, reach: float = 1.0
    ) -> np.ndarray:
        """Return a mask of cells that may have a point within each query's squared distance bound."""
        to_origins = vectors.squared_distances(queries, self.origins)
        to_centroids = vectors.squared_distances(queries, self.centers)
        nearest_origin = to_origins.argmin(axis=1)
        max_sq_norm = max(
            vectors.squared_norms(arr).max() for arr in (self.origins, self.centers)
        )
        eps = _FLOAT_TOLERANCE * (
            vectors.squared_norms(queries)[:, None] + max_sq_norm + 1e-300
        )
        gaps = (
            self.margins[nearest_origin]
            + to_centroids
            - to_origins.min(axis=1, keepdims=True)
        )
        origin_ids, inverse = np.unique(nearest_origin, return_inverse=True)
        axis_sq = (
            vectors.squared_distances(self.origins[origin_ids], self.centers)[inverse]
            + eps
        )
        return gaps <= 2 * reach * np.sqrt(axis_sq * bounds[:, None]) + eps


def runs(rows: Sequence) -> Iterator[Sequence]:
    """Split rows into batches to limit the size of intermediate results."""
    return (
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )


def _group_indices_by_cell(cell: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(cell, kind="stable")
    boundaries = [0, *(np.flatnonzero(np.diff(cell[order])) + 1), len(cell)]
    return [order[start:end] for start, end in pairwise(boundaries)]


def _compute_centroids(points: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return np.array(
        [
            points[members].mean(axis=0, dtype=float)
            for members in _group_indices_by_cell(cell)
        ]
    )


def _score_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score the centroids for each point; lower is closer.

    Single precision is sufficient because a wrong ranking only affects performance.
    """
    mean = centroids.mean(axis=0)
    centered = (centroids - mean).astype(np.float32)
    scores = (points - mean.astype(np.float32)) @ (-2 * centered.T)
    scores += vectors.squared_norms(centered)
    return scores


def divide(points: np.ndarray, fineness: int = 4) -> np.ndarray:
    """Cluster n points into about `fineness` * sqrt(n) cells and return each point's cell ID."""
    centroids = points[:: max(math.isqrt(len(points)) // fineness, 1)]
    for _ in range(_REFINEMENT_ITERATIONS):
        nearest = np.concatenate(
            [
                _score_centroids(batch, centroids).argmin(axis=1)
                for batch in runs(points)
            ]
        )
        cell = np.unique(nearest, return_inverse=True)[1]
        centroids = _compute_centroids(points, cell)
    return cell


def search(
    queries: np.ndarray,
    bounds: np.ndarray,
    points: np.ndarray,
    cell: np.ndarray,
    k: int,
) -> SearchResult:
    """Find up to `k` nearest points within each query's bound, in a block clustered into cells.

    The queries are also clustered so that each has a nearby origin. Each query probes its nearest
    few cells first to tighten its bound for the remaining ones. Ties go to the lower point index.
    """
    centroids = _compute_centroids(points, cell)
    cell_members = _group_indices_by_cell(cell)
    query_indices = np.arange(len(queries))
    cell_sizes = np.bincount(cell)
    top_k_dists = np.repeat(bounds[:, None], k, axis=1)
    bounds, hits = top_k_dists[:, -1], [
        (query_indices[:0], query_indices[:0], np.empty(0))
    ]

    def scan_points(rows: np.ndarray, members: np.ndarray) -> int:
        candidates = points[members]
        for batch in runs(rows):
            batch = batch[
                vectors.may_have_neighbor_within(
                    queries[batch], candidates, bounds[batch]
                )
            ]
            indices, distances = vectors.nearest_rows(queries[batch], candidates, k)
            top_k_dists[batch] = np.sort(
                np.hstack([top_k_dists[batch], distances]), axis=1
            )[:, :k]
            in_bound = distances <= bounds[batch, None]
            hits.append(
                (
                    batch[in_bound.nonzero()[0]],
                    members[indices[in_bound]],
                    distances[in_bound],
                )
            )
        return len(rows) * len(members)

    def probe_cells() -> int:
        return sum(map(scan_points, map(np.flatnonzero, probe_mask), cell_members))

    probe_mask = np.empty((len(centroids), len(queries)), bool)
    for batch in runs(query_indices):
        scores = _score_centroids(queries[batch], centroids)
        kth = min(_INITIAL_PROBE_CELLS, len(centroids)) - 1
        probe_mask[:, batch] = (
            scores <= np.partition(scores, kth, axis=1)[:, kth, None]
        ).T
    n_pairs = probe_cells()

    origins = _compute_centroids(queries, divide(queries, fineness=2))
    partition = CellPartition(
        origins, centroids, margins(points, cell, origins, centroids)
    )
    needs_full_scan = np.empty(len(queries), bool)
    for batch in runs(query_indices):
        is_candidate = (
            partition.within(queries[batch], bounds[batch]) & ~probe_mask[:, batch].T
        )
        needs_full_scan[batch] = is_candidate @ cell_sizes > max(
            _MAX_CELL_SCAN_FRACTION * len(points), _ROWS_PER_BATCH
        )
        probe_mask[:, batch] = is_candidate.T & ~needs_full_scan[batch]
    n_pairs += probe_cells()

    # Full-scan queries keep only their bound. Drop their initial hits to avoid duplicates.
    hits[:] = [
        tuple(arr[~needs_full_scan[chunk[0]]] for arr in chunk) for chunk in hits
    ]
    top_k_dists[needs_full_scan] = bounds[needs_full_scan, None]
    n_pairs += sum(
        scan_points(query_indices[needs_full_scan], batch)
        for batch in runs(np.arange(len(points)))
    )

    query, point, distance = map(np.concatenate, zip(*hits))
    order = np.lexsort((point, distance, query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    top_k = order[(rank < k) & (distance <= bounds[query])[order]]
    return SearchResult(query[top_k], point[top_k], distance[top_k], n_pairs)
