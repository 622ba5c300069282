"""Task-local detection of duplicate byte windows using a sample of their suffixes.

Every window has an anchor (minimizer): among its first `n_offsets` positions, the one whose next
bytes, the core, have the lowest hash. This depends only on the window, so equal windows have the
same core at the same offset. Adjacent windows usually share an anchor, and then form a segment:

    |<-- lead -->|<-- core -->|         |
    start        anchor                 end of the last window

Two windows are equal if their segments match far enough on both sides of the anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from briefsmith.llm import batches
from briefsmith.llm.suffix_sort import Suffixes, sort_suffixes

# The rolling hash base is odd, so it is invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BLOCK_WINDOWS = 1 << 16
_POSITION = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Per-segment arrays: text index, byte range in that text, anchor offset and core hash."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray
    core: np.ndarray


class AnchorSegmenter:
    """Splits texts into segments, using a sliding window of `window` bytes."""

    def __init__(self, window: int):
        self.window = window
        self.n_offsets = n_offsets_for(window)
        self._powers, self._inverses = (
            np.cumprod(np.full(_BLOCK_WINDOWS + window, factor, np.uint64))
            for factor in (_BASE, pow(_BASE, -1, 1 << 64))
        )

    def _block(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Segment a block, also splitting at `breaks`. Return starts, ends, anchors and core hashes."""
        core_bytes = self.window - self.n_offsets + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[1 : len(data) + 1], out=sums[1:])
        hashes = (sums[core_bytes:] - sums[:-core_bytes]) * self._inverses[
            : len(sums) - core_bytes
        ]
        # Store the position in the low 32 bits, so the minimum includes it and ties go to the leftmost.
        minimizers = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
        for level in range(self.n_offsets.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        inner_breaks = breaks[(breaks > 0) & (breaks < len(minimizers))]
        bounds = np.union1d(batches.run_offsets(minimizers), inner_breaks)
        anchors = (minimizers[bounds[:-1]] & _POSITION).astype(np.int64)
        return (
            bounds[:-1],
            bounds[1:] + self.window - 1,
            anchors,
            hashes[anchors].view(np.int64),
        )

    def stretches(self, texts: pa.BinaryArray) -> Iterator[Segments]:
        """Yield segments in order, one block at a time. Each window is in exactly one segment."""
        data, offsets = batches.buffers(texts)
        breaks = np.concatenate([offsets, offsets - self.window + 1])
        for block_start in range(0, len(data) - self.window + 1, _BLOCK_WINDOWS):
            block = data[block_start : block_start + _BLOCK_WINDOWS + self.window - 1]
            start, end, anchor, core_hash = self._block(block, breaks - block_start)
            text_no = np.searchsorted(offsets, block_start + start, side="right") - 1
            shift = block_start - offsets[text_no]
            is_within_text = block_start + end <= offsets[text_no + 1]
            columns = (text_no, start + shift, end + shift, anchor - start, core_hash)
            yield Segments(*(column[is_within_text] for column in columns))


def n_offsets_for(window: int) -> int:
    """Return a power-of-two offset count that leaves a core of at least a third of the window."""
    return 1 << max((2 * window // 3).bit_length() - 1, 0)


class _DirectionalOrder:
    """Suffix ordering of segments, reading in one direction from their anchors."""

    def __init__(self, suffixes: Suffixes, group_offsets: np.ndarray):
        order, self._shared = sort_suffixes(suffixes, group_offsets)
        self._rank = np.argsort(order)
        self.longest_match = np.maximum(self._shared, np.append(self._shared[1:], -1))[
            self._rank
        ]

    def classes(self, prefix_len: int, indices: np.ndarray) -> np.ndarray:
        """Return equivalence class ids, equal for segments that share a `prefix_len`-byte prefix."""
        return np.cumsum(self._shared < prefix_len)[self._rank[indices]]


def find_repeated_ranges(
    contents: pa.BinaryArray, leads: np.ndarray, group_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index and duplicate byte range of each segment sharing a window within its group.

    All windows of a segment overlap in its core, so the duplicates cover one contiguous byte range.
    """
    data, offsets = batches.buffers(contents)
    anchors = offsets[:-1] + leads
    right = _DirectionalOrder(
        Suffixes(data, anchors, offsets[1:] - anchors), group_offsets
    )
    left = _DirectionalOrder(
        Suffixes(data[::-1].copy(), len(data) - anchors, leads), group_offsets
    )

    starts, ends = np.full((2, len(leads)), -1)
    min_offset = window - right.longest_match
    for offset in range(left.longest_match.max() + 1):
        indices = np.flatnonzero(
            (min_offset <= offset) & (offset <= left.longest_match)
        )
        window_keys = right.classes(window - offset, indices) << 32 | left.classes(
            offset, indices
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        duplicates = indices[counts[inverse] > 1]
        starts[duplicates] = leads[duplicates] - offset
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    indices = np.flatnonzero(ends >= 0)
    return indices, starts[indices], ends[indices]
