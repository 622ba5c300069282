"""Minimal perfect hashing by hash and displace: map n keys to distinct slots 0 to n - 1.

Keys are hashed into buckets of two on average, and each bucket stores one integer, its pilot. A
positive pilot seeds a hash that maps the bucket's keys to free slots. Single-key buckets are
assigned last and encode a remaining slot directly as a negative pilot.
"""

from itertools import count

import numpy as np

from briefsmith.llm.hashing import mix

_KEYS_PER_BUCKET = 2


def n_buckets(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for a table of `n_keys` keys."""
    return n_keys // _KEYS_PER_BUCKET + 1


def buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key."""
    return (mix(keys, seed=1) % np.uint64(n_buckets(n_keys))).astype(np.int64)


def slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its pilot. Keys not in the table map to an arbitrary slot."""
    hashed = mix(keys ^ mix(pilots.astype(np.uint64), seed=2)) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys, testing each seed on all equal-sized buckets at once."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("Equal keys cannot have a slot each")
    bucket_ids = buckets(keys, n_keys)
    order = np.argsort(bucket_ids, kind="stable")
    keys, bucket_ids = keys[order], bucket_ids[order]
    sizes = np.bincount(bucket_ids)[bucket_ids]
    pilots = np.zeros(n_buckets(n_keys), np.int32)
    is_taken = np.zeros(n_keys, bool)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending = np.flatnonzero(sizes == size).reshape(-1, size)
        for pilot in count(1):
            candidates = slots(keys[pending], np.full(1, pilot), n_keys)
            is_first_claim = np.zeros(candidates.size, bool)
            is_first_claim[np.unique(candidates, return_index=True)[1]] = True
            fits = (
                is_first_claim.reshape(candidates.shape) & ~is_taken[candidates]
            ).all(axis=1)
            is_taken[candidates[fits]] = True
            pilots[bucket_ids[pending[fits, 0]]] = pilot
            pending = pending[~fits]
            if not len(pending):
                break
    pilots[bucket_ids[sizes == 1]] = ~np.flatnonzero(~is_taken)
    return pilots
