"""Task-local aggregation of next-token prediction counts over a batch of token sequences.

Predictions are grouped into one row per (token, history). A prediction within `CUE_SPAN` tokens
after the marker also has cues: the distinct tokens that precede it in its sequence. Its row stores
the deduplicated cues and a prediction-to-cue index, so Spark counts and joins each cue once per row.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from briefsmith.operators import vectors

# A context is bit-packed into a long: its kind and three token ids, each incremented by one.
TOKEN_BITS, KIND_SHIFT = 20, 60
CUE_KIND, CUE_SPAN = 4, 6

SCHEMA = pa.schema(
    {
        "token": pa.int32(),
        "history": pa.int64(),
        "n": pa.int64(),
        "cues": pa.list_(pa.int32()),
        "cue_counts": pa.list_(pa.int64()),
        "members": pa.binary(),
    }
)

_IDS_PER_BATCH = 1 << 21


def _runs(lengths: np.ndarray) -> Iterator[slice]:
    """Split rows into consecutive slices with a bounded total number of ids."""
    starts = np.unique(
        (lengths.cumsum() - lengths) // _IDS_PER_BATCH, return_index=True
    )[1]
    return (slice(start, end) for start, end in pairwise([*starts, len(lengths)]))


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _factorize_pairs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the keys and ids of the distinct pairs, and each pair's index into them."""
    distinct, codes = _factorize(keys.astype(np.int64) << TOKEN_BITS | ids)
    return *np.divmod(distinct, 1 << TOKEN_BITS), codes


def _to_record_batch(**columns) -> pa.RecordBatch:
    n_rows = len(columns["token"])
    return pa.record_batch(
        [columns.get(name, pa.nulls(n_rows)) for name in SCHEMA.names], SCHEMA
    )


def _cue_columns(row_idx: np.ndarray, lengths: np.ndarray, cues: np.ndarray) -> dict:
    """Aggregate predictions by sorted `row_idx`. `lengths` splits the flat `cues` by prediction."""
    cue_rows, distinct, codes = _factorize_pairs(row_idx.repeat(lengths), cues)
    n = np.bincount(row_idx)
    n_cues = np.bincount(cue_rows)
    ends = n.cumsum()[:-1]
    per_row = zip(
        np.split(lengths, ends), np.split(codes, lengths.cumsum()[ends - 1]), n_cues
    )
    members = [
        np.concatenate([sizes, row_codes - row_codes[0]])
        .astype(np.min_scalar_type(n_distinct))
        .tobytes()
        for sizes, row_codes, n_distinct in per_row
    ]
    return {
        "n": n,
        "cues": vectors.to_list_array(distinct.astype(np.int32), n_cues),
        "cue_counts": vectors.to_list_array(np.bincount(codes), n_cues),
        "members": members,
    }


def _tally_run(sequences: pa.ListArray, marker: int) -> Iterator[pa.RecordBatch]:
    ids = sequences.flatten().to_numpy()
    sizes = sequences.value_lengths().fill_null(0).to_numpy()
    seq_start = (sizes.cumsum() - sizes).astype(np.int32).repeat(sizes)
    position = np.arange(len(ids), dtype=np.int32) - seq_start
    history = np.zeros(len(ids), np.int64)
    has_cues = np.zeros(len(ids), bool)
    for lag in range(CUE_KIND - 1, 0, -1):
        history <<= TOKEN_BITS
        history[lag:] |= (ids[:-lag] + 1) * (position[lag:] >= lag)
    for lag in range(1, CUE_SPAN + 1):
        has_cues[lag:] |= (ids[:-lag] == marker) & (position[lag:] >= lag)
    histories, history_codes = _factorize(history)
    history_codes, tokens, ngram_codes = _factorize_pairs(history_codes, ids)
    histories = histories[history_codes]

    n = np.bincount(ngram_codes[(position > 0) & ~has_cues], minlength=len(tokens))
    yield _to_record_batch(token=tokens[n > 0], history=histories[n > 0], n=n[n > 0])

    cued_idx = np.flatnonzero(has_cues)
    if len(cued_idx) == 0:
        return
    # A prediction's cues are the first occurrences of the ids that precede it in its sequence.
    last_cued_pos = np.zeros(len(ids), np.int32)
    np.maximum.at(last_cued_pos, seq_start[cued_idx], position[cued_idx])
    prefix_idx = np.flatnonzero(position < last_cued_pos[seq_start])
    dedup_keys = seq_start[prefix_idx].astype(np.int64) << TOKEN_BITS | ids[prefix_idx]
    first_idx = prefix_idx[np.sort(np.unique(dedup_keys, return_index=True)[1])]
    cued_idx = cued_idx[np.argsort(ngram_codes[cued_idx], kind="stable")]
    cue_ids = ids[first_idx]
    cue_starts = first_idx.searchsorted(seq_start[cued_idx])
    lengths = first_idx.searchsorted(cued_idx) - cue_starts
    for chunk in _runs(lengths):
        ngrams, row_idx = np.unique(ngram_codes[cued_idx[chunk]], return_inverse=True)
        shifts = (cue_starts[chunk] - lengths[chunk].cumsum() + lengths[chunk]).repeat(
            lengths[chunk]
        )
        columns = _cue_columns(
            row_idx, lengths[chunk], cue_ids[shifts + np.arange(len(shifts))]
        )
        yield _to_record_batch(
            token=tokens[ngrams], history=histories[ngrams], **columns
        )


def tally(sequences: pa.ListArray, marker: int) -> Iterator[pa.RecordBatch]:
    """Yield prediction counts as `SCHEMA` batches, skipping the first token of each sequence."""
    for chunk in _runs(sequences.value_lengths().fill_null(0).to_numpy()):
        yield from _tally_run(sequences[chunk], marker)


def sum_over_cues(members: bytes, n: int, values: np.ndarray) -> np.ndarray:
    """Sum `values` over the cues of each of a row's `n` predictions."""
    packed = np.frombuffer(members, np.min_scalar_type(len(values))).astype(np.intp)
    return np.add.reduceat(values[packed[n:]], packed[:n].cumsum() - packed[:n])
