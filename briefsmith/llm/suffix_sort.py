"""Task-local suffix sorting of a single buffer using hash comparisons.

Two suffixes are compared by binary searching for the length of their longest common prefix (LCP),
using prefix sums of a polynomial hash to test substring equality in constant time. A comparison
thus takes logarithmic time however long the common prefix is. Hashes can collide, so the sorted
order is verified against the raw bytes, and the sort is retried with another base on failure.
"""

import random
from typing import NamedTuple

import numpy as np

from briefsmith.llm import batches

# A Mersenne prime, small enough for a product of two residues to fit a signed 64-bit integer.
MODULUS = (1 << 31) - 1


class Suffixes(NamedTuple):
    """Suffixes of `data` that begin at `starts`, truncated to `lengths` bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def byte_at(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each selected suffix, or -1 if past its end."""
        values = self.data.take(self.starts[indices] + offsets, mode="clip").astype(
            np.int16
        )
        return np.where(offsets < self.lengths[indices], values, -1)


class _SuffixComparator:
    """Vectorized comparator for pairs of suffixes."""

    def __init__(self, suffixes: Suffixes, base: int, modulus: int):
        powers = np.ones(1, np.int64)
        while len(powers) <= len(suffixes.data):
            powers = np.concatenate(
                [powers, powers * pow(base, len(powers), modulus) % modulus]
            )
        self._sums = batches.sizes_to_offsets(
            suffixes.data * powers[: len(suffixes.data)] % modulus
        )
        self._suffixes = suffixes
        self._modulus = modulus
        self._scales = powers[suffixes.starts]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, assuming no hash collisions."""
        starts = self._suffixes.starts
        lengths = self._suffixes.lengths
        sides = [
            (starts[side], self._sums[starts[side]], self._scales[other_side])
            for side, other_side in ((left, right), (right, left))
        ]
        low = np.zeros(len(left), np.int64)
        high = np.minimum(lengths[left], lengths[right])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            # Each hash includes a factor of base ** start, so cross-multiply to compare them.
            left_hash, right_hash = (
                (self._sums[start + middle] - start_sum) % self._modulus * scale
                for start, start_sum, scale in sides
            )
            are_equal = (left_hash - right_hash) % self._modulus == 0
            low = np.where(are_equal, middle, low)
            high = np.where(are_equal, high, middle - 1)
        return low

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is lexicographically <= the right suffix."""
        lcp = self.common_extension(left, right)
        return self._suffixes.byte_at(left, lcp) <= self._suffixes.byte_at(right, lcp)


def _merge_sort(comparator: _SuffixComparator, group_offsets: np.ndarray) -> np.ndarray:
    """Merge sort each group bottom-up, vectorizing all merges of the same width."""
    order = np.arange(group_offsets[-1])
    index_in_group = order - group_offsets[batches.parent_indices(group_offsets)]
    width = 1
    while len(right_indices := np.flatnonzero(index_in_group & width)):
        # Binary search the left run for the insertion point of each suffix in the right run.
        index_in_run = index_in_group[right_indices] % width
        low = right_indices - index_in_run - width
        high = right_indices - index_in_run
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sorts_after = comparator.in_order(
                order[middle], order[right_indices[active]]
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        # Insertion points are monotonic unless hashes collide. Enforce this so no suffix is lost.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(low) + index_in_run] = True
        order[from_right], order[~from_right] = order[right_indices], np.delete(
            order, right_indices
        )
        width *= 2
    return order


def _verify_order_and_lcp(
    suffixes: Suffixes, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check the order and LCP lengths of adjacent suffixes against the raw bytes."""
    left_byte = suffixes.byte_at(left, lcp)
    right_byte = suffixes.byte_at(right, lcp)
    data = suffixes.data.tobytes()
    pairs = zip(
        suffixes.starts[left].tolist(), suffixes.starts[right].tolist(), lcp.tolist()
    )
    return ((left_byte < right_byte) | (left_byte < 0)).all() and all(
        data[i : i + n] == data[j : j + n] for i, j, n in pairs
    )


def sort_suffixes(
    suffixes: Suffixes, group_offsets: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of each group and each entry's LCP length with its predecessor.

    The first entry in a group has an LCP of -1, so not even an empty match spans two groups.
    """
    non_first = np.setdiff1d(
        np.arange(group_offsets[-1]), group_offsets, assume_unique=True
    )
    rng = random.Random(0)
    while True:
        comparator = _SuffixComparator(suffixes, rng.randrange(2, modulus), modulus)
        order = _merge_sort(comparator, group_offsets)
        lcp = np.full(len(order), -1)
        lcp[non_first] = comparator.common_extension(
            order[non_first - 1], order[non_first]
        )
        if _verify_order_and_lcp(
            suffixes, order[non_first - 1], order[non_first], lcp[non_first]
        ):
            return order, lcp
