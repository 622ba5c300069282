"""Dense vector operations on batches within a task, and array reduction across tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from briefsmith.runtime.session import parallelism

Arrays = Mapping[str, np.ndarray]

_SCORES_AT_ONCE = 1 << 22
_PAIRS_AT_ONCE = 1 << 9
_SLICE_LENGTH = 1 << 14
_TASKS_PER_CORE = 2
_MOST_VALUES_COLLECTED = 1 << 23


def _view_packed_vectors(packed: pa.Array) -> np.ndarray:
    """Return a zero-copy matrix view of a packed vector column."""
    if len(packed) == 0:
        return np.empty((0, 0), np.float32)
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:end], np.float32).reshape(len(packed), -1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-null vectors (lists or packed) to a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_nested(vectors.type):
        return _view_packed_vectors(vectors)
    widths = np.unique(np.diff(vectors.offsets))
    if len(widths) > 1:
        raise ValueError(
            f"Vectors must be equally long, but have lengths {widths.tolist()}"
        )
    return vectors.flatten().to_numpy().reshape(len(vectors), widths.sum())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers much faster than a float array."""
    data = pa.py_buffer(np.ascontiguousarray(matrix, np.float32))
    row_type = pa.binary(4 * matrix.shape[1])
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray, is_null=None
) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32()
    )
    mask = None if is_null is None else pa.array(is_null, pa.bool_())
    return pa.ListArray.from_arrays(offsets, values, mask=mask)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances, in double precision."""
    left = np.asarray(left, np.float64)
    right = np.asarray(right, np.float64)
    distances = squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T
    return np.maximum(distances, 0, out=distances)


def _row_bytes(matrix: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )


def first_copies(points: np.ndarray, copies: int) -> np.ndarray:
    """Return the sorted indices of the first `copies` occurrences of each distinct row."""
    row_keys = _row_bytes(points)
    order = np.argsort(row_keys, kind="stable")
    later, earlier = order[copies:], order[:-copies]
    is_excess = np.empty(len(later), bool)
    for start in range(0, len(later), _PAIRS_AT_ONCE):
        chunk = slice(start, start + _PAIRS_AT_ONCE)
        is_excess[chunk] = row_keys[later[chunk]] == row_keys[earlier[chunk]]
    return np.delete(np.arange(len(points)), later[is_excess])


def _approximate_scores(queries: np.ndarray, points: np.ndarray) -> Iterator[tuple]:
    """Yield the row slice, scores and error bounds for each batch of queries.

    A score is the squared distance to a point minus the query's squared norm.
    """
    norms = squared_norms(points)
    relative_error = 4 * (points.shape[1] + 2) * np.finfo(np.float32).eps
    batch_size = max(_SCORES_AT_ONCE // len(points), 128)
    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        scores = (-2 * queries[rows]) @ points.T
        scores += norms
        yield rows, scores, relative_error * (
            squared_norms(queries[rows]) + norms.max()
        )


def may_have_neighbor_within(
    queries: np.ndarray, points: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Flag queries that may have a point within their squared distance bound. No false negatives."""
    lower_bounds = squared_norms(queries)
    for rows, scores, error in _approximate_scores(queries, points):
        lower_bounds[rows] += scores.min(axis=1) - error
    return ~(lower_bounds > bounds)


def nearest_rows(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and squared distances of each query's `k` nearest points.

    The result is exact, with ties broken by lowest index. A single-precision matrix product prunes
    points that are too far even allowing for rounding error; the rest get exact distances.
    """
    k = min(k, len(points))
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    for rows, scores, error in _approximate_scores(queries, points):
        batch = queries[rows]
        kth = (
            scores.min(axis=1)
            if k == 1
            else np.partition(scores, k - 1, axis=1)[:, k - 1]
        )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(~(scores > (kth + error)[:, None])), len(points)
        )
        exact_distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            differences = (
                batch[query_idx[chunk]].astype(np.float64) - points[point_idx[chunk]]
            )
            exact_distances[chunk] = np.square(differences).sum(axis=1)
        top_k_positions = np.searchsorted(query_idx, np.arange(len(batch)))[
            :, None
        ] + np.arange(k)
        top_k = np.lexsort((point_idx, exact_distances, query_idx))[top_k_positions]
        indices[rows], distances[rows] = point_idx[top_k], exact_distances[top_k]
    return indices, distances


def nearest_rows_deduplicated(
    queries: np.ndarray, points: np.ndarray, k: int, search: Callable = nearest_rows
) -> tuple[np.ndarray, np.ndarray]:
    """Run `search` on the distinct queries only, and map the results back to every query."""
    _, unique_idx, inverse = np.unique(
        _row_bytes(queries), return_index=True, return_inverse=True
    )
    indices, distances = search(queries[unique_idx], points, k)
    return indices[inverse], distances[inverse]


def _reduce_by_key(pairs: Iterable[tuple], combine: np.ufunc) -> dict:
    totals = {}
    for key, values in pairs:
        if key in totals:
            combine(totals[key], values, out=totals[key])
        else:
            totals[key] = np.array(values, np.float64)
    return totals


def _serialize_slices(
    slices: Mapping[tuple[str, int], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    if slices:
        names, starts = zip(*slices)
        arrays = list(slices.values())
        values = to_list_array(np.concatenate(arrays), list(map(len, arrays)))
        yield pa.record_batch({"name": names, "start": starts, "values": values})


def _deserialize_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    for batch in batches:
        for name, start, values in zip(*batch.columns):
            yield (name.as_py(), start.as_py()), values.values.to_numpy()


def reduce_arrays(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    shapes: Mapping[str, tuple[int, ...]],
    combine: np.ufunc = np.add,
) -> dict[str, np.ndarray]:
    """Reduce the arrays of the given `shapes` from `summarize` with `combine` (sum by default).

    Each task emits one partial aggregate, split into slices. If the partials are too large to
    collect together, they are shuffled and reduced by slice, so only the final result reaches the
    driver. Arrays that are never yielded are returned as zeros.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for summary in summarize(batches) for pair in summary.items())
        yield from _serialize_slices(
            {
                (name, start): total.ravel()[start : start + _SLICE_LENGTH]
                for name, total in _reduce_by_key(pairs, combine).items()
                for start in range(0, total.size, _SLICE_LENGTH)
            }
        )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _serialize_slices(
            _reduce_by_key(_deserialize_slices(batches), combine)
        )

    schema = "name string, start bigint, values array<double>"
    n_tasks = _TASKS_PER_CORE * parallelism(df.sparkSession)
    totals = {name: np.zeros(shape) for name, shape in shapes.items()}
    partials = df.coalesce(n_tasks).mapInArrow(reduce_partition, schema)
    if n_tasks * sum(total.size for total in totals.values()) > _MOST_VALUES_COLLECTED:
        partials = partials.repartition("name", "start").mapInArrow(
            merge_slices, schema
        )
    for (name, start), values in _reduce_by_key(
        _deserialize_slices(partials.toArrow().to_batches()), combine
    ).items():
        totals[name].reshape(-1)[start : start + len(values)] = values
    return totals
