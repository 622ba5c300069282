"""Word shingle sets, SuperMinHash signatures, and exact intersection sizes for small groups of sets."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from briefsmith.llm import batches
from briefsmith.llm.hashing import mix, span_hashes

# Shingles that occur in more sets than this are counted with a matrix product instead of pairwise.
_RARE_THRESHOLD = 32
_COLUMNS_PER_PRODUCT = 2048


class Sets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def part(self, start: int, end: int) -> "Sets":
        """Return the sets with indices in [`start`, `end`)."""
        offsets = self.offsets[start : end + 1]
        return Sets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])


def shingle_sets(texts: pa.BinaryArray, n_words: int) -> Sets:
    """Return the distinct hashed shingles of `n_words` words in each text.

    A shorter text yields one shingle, or none if it has no words. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    data, text_offsets = batches.buffers(pc.ascii_lower(delimited.view(pa.string())))
    is_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    starts, ends = np.flatnonzero(np.diff(is_word, prepend=False)).reshape(-1, 2).T
    word_offsets = np.searchsorted(starts, text_offsets)

    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    pad_positions = np.repeat(word_offsets[1:], n_words - 1)
    words = np.insert(span_hashes(data, starts, ends), pad_positions, 0)
    shingles = np.zeros(max(len(words) - n_words + 1, 0), np.uint64)
    for shift in range(n_words):
        shingles = mix(shingles + words[shift : shift + len(shingles)])
    word_counts = np.diff(word_offsets)
    set_starts = word_offsets[:-1] + (n_words - 1) * np.arange(len(texts))
    set_ends = set_starts + np.maximum(word_counts - n_words + 1, word_counts > 0)
    per_text = [
        np.sort(shingles[start:end])
        for start, end in zip(set_starts.tolist(), set_ends.tolist())
    ]

    values = np.concatenate(per_text)
    offsets = batches.sizes_to_offsets(set_ends - set_starts)
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return Sets(values[distinct_indices], np.searchsorted(distinct_indices, offsets))


def super_minhash(sets: Sets, n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature (Ertl, 2017) per set. Empty sets get all-infinite signatures.

    Each element draws its own permutation of the slots and gives the slot of rank j the candidate
    value j + r, for a new random r in [0, 1). Each slot keeps its minimum. One element therefore
    rarely determines several slots, which gives lower variance than MinHash. Ranks are drawn one
    at a time, vectorized over all elements. A set finishes early once all its slots are filled,
    since later ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets.sizes), n_slots), np.inf)
    elements = sets.values
    set_ids = batches.parent_indices(sets.offsets)
    identity = np.arange(n_slots, dtype=np.min_scalar_type(n_slots))
    for rank in range(n_slots):
        random_bits = mix(elements, seed=rank)
        candidates = rank + (random_bits & np.uint64(0xFFFFFFFF)) / float(1 << 32)
        swap_indices = rank + (
            (random_bits >> np.uint64(32)).astype(np.int64) * (n_slots - rank) >> 32
        )
        if rank == 0:
            slots = swap_indices
        else:
            slots = permutations[perm_offsets + swap_indices]
            permutations[perm_offsets + swap_indices] = permutations[
                perm_offsets + rank
            ]
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slots, candidates)

        is_active = np.isinf(signatures).any(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not len(elements):
            break
        if rank == 0:
            # Most large sets finish at rank 0, so allocate permutations only for active elements.
            permutations = np.tile(identity, len(elements))
            perm_offsets = n_slots * np.arange(len(elements))
            permutations[perm_offsets + swap_indices[is_active]] = 0
        else:
            perm_offsets = perm_offsets[is_active]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH bucket key per signature and band, seeded so that bands do not share buckets."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = mix(np.arange(n_bands, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix(keys + bands[:, :, row])
    return keys.view(np.int64)


def intersection_sizes(sets: Sets) -> np.ndarray:
    """Return a matrix whose strict upper triangle holds the pairwise intersection sizes."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.values, kind="stable")
    set_ids = batches.parent_indices(sets.offsets)[order]
    posting_offsets = batches.run_offsets(sets.values[order])
    doc_freqs = np.diff(posting_offsets)
    shingle_ids = batches.parent_indices(posting_offsets)
    is_rare = doc_freqs[shingle_ids] <= _RARE_THRESHOLD

    counts = np.zeros((n_sets, n_sets), np.int64)
    n_remaining = posting_offsets[1:][shingle_ids] - np.arange(len(set_ids)) - 1
    positions = np.flatnonzero(is_rare & (n_remaining > 0))
    for distance in range(1, min(_RARE_THRESHOLD, n_sets)):
        np.add.at(
            counts.reshape(-1),
            set_ids[positions] * n_sets + set_ids[positions + distance],
            1,
        )
        positions = positions[n_remaining[positions] > distance]

    rows = set_ids[~is_rare]
    columns = batches.parent_indices(
        batches.sizes_to_offsets(doc_freqs[doc_freqs > _RARE_THRESHOLD])
    )
    for start, end in pairwise(batches.run_offsets(columns // _COLUMNS_PER_PRODUCT)):
        incidence = np.zeros(
            (n_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
