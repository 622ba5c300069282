"""Task-local helpers for processing Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# Per-row overhead added to each value's size, so that chunks of short values also stay small.
_ROW_BYTES = 64


def is_continuation_byte(byte):
    """Check whether a byte is a UTF-8 continuation byte. Works element-wise on arrays."""
    return byte & 0xC0 == 0x80


def buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and the value offsets into them."""
    _, offset_buffer, data_buffer = values.buffers()
    if len(values) == 0 or data_buffer is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each offset range as raw bytes, which Spark transfers much faster than lists."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    arrow_buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal consecutive keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    return sizes_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_BYTES
    )


def _slice_offsets(byte_offsets: np.ndarray, n_bytes: int) -> np.ndarray:
    return run_offsets(byte_offsets[:-1] // n_bytes)


def slice_by_bytes(values: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a binary array into slices that exceed `n_bytes` by at most one value."""
    for start, end in pairwise(_slice_offsets(_byte_offsets(values), n_bytes)):
        yield values[start:end]


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the size of one binary column, as in `slice_by_bytes`."""
    for batch in batches:
        for start, end in pairwise(
            _slice_offsets(_byte_offsets(batch[column]), n_bytes)
        ):
            yield batch[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Chunk like `pieces`, but never split a group. Rows must be sorted by the integer `key`."""
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        starts = run_offsets(rows[key].to_numpy())[:-1]
        for start, end in pairwise(
            starts[_slice_offsets(_byte_offsets(rows[column])[starts], n_bytes)]
        ):
            yield rows[start:end]
        pending_group = rows[starts[-1] :]
    if pending_group is not None:
        yield pending_group


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (value, rows) for each run of equal integer `key` values. Runs never span batches."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            yield int(keys[start]), batch[start:end]
