"""Document quality filters based on word statistics and compression ratios.

Prose has a fairly stable zstandard compression ratio. Text that compresses much better is
repetitive, and text that barely compresses is noise or encoded data. Short texts give the
compressor little context, so thresholds depend on length. Fixed-size chunks are also checked,
because a repetitive section and a noisy section can average out to a normal overall ratio.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefsmith.llm import batches
from briefsmith.llm.columns import other_columns, unnest_columns, utf8, nest_columns

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
REPEAT_WORDS = 3

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WORD_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BYTE_COUNTS = (
    "n_bytes",
    "compressed_bytes",
    "n_chunks",
    "n_repetitive_chunks",
    "n_noisy_chunks",
)
_COUNTS = _WORD_COUNTS + _BYTE_COUNTS


class CompressionBand(NamedTuple):
    """Allowed range of the compressed-to-raw size ratio for texts of at least `from_bytes`."""

    from_bytes: int
    lowest: float
    highest: float


# The upper bounds allow for scripts with three bytes per character, which compress less.
COMPRESSION_BANDS = (
    CompressionBand(0, 0.0, float("inf")),
    CompressionBand(128, 0.40, 1.10),
    CompressionBand(512, 0.34, 0.90),
    CompressionBand(1024, 0.30, 0.80),
    CompressionBand(2048, 0.26, 0.72),
    CompressionBand(8192, 0.21, 0.66),
    CompressionBand(65536, 0.16, 0.62),
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. `bands` must be sorted by length, starting at 0 bytes."""

    least_words: int = 50
    most_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = COMPRESSION_BANDS
    chunk_bytes: int = 2048
    most_odd_chunk_percent: int = 30
    level: int = 3

    def band(self, n_bytes: int) -> CompressionBand:
        """Return the compression band for a text of `n_bytes` bytes."""
        return [band for band in self.bands if band.from_bytes <= n_bytes][-1]


def _dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _word_counts(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's words, and the words covered by an n-gram repeated within that text."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_ids = _dense_ids(tokens.values)[is_word]
    text_ids = batches.parent_indices(tokens.offsets.to_numpy())[is_word]

    # Build n-gram ids one word at a time, starting from the text id, so that matching is exact.
    last_offset = REPEAT_WORDS - 1
    starts = np.flatnonzero(text_ids[:-last_offset] == text_ids[last_offset:])
    ngram_ids = text_ids[starts]
    for offset in range(REPEAT_WORDS):
        ngram_ids = _dense_ids(ngram_ids * len(is_word) + word_ids[starts + offset])
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[np.add.outer(repeat_starts, np.arange(REPEAT_WORDS))] = True
    return tuple(
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids, text_ids[is_covered])
    )


def _character_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (
        len(text.translate(None, SPACES + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _compression_counts(
    text: bytes, compress, size: int, band: CompressionBand
) -> tuple[int, ...]:
    """Compute compression metrics. The last chunk may overlap the previous one to be full size."""
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) > size
        else []
    )
    ratios = [len(compress(text[start : start + size])) / size for start in starts]
    return (
        len(text),
        len(compress(text)),
        len(ratios),
        sum(ratio < band.lowest for ratio in ratios),
        sum(ratio > band.highest for ratio in ratios),
    )


def _compute_metrics(texts: pa.BinaryArray, rules: QualityRules) -> pa.StructArray:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunk_args = (rules.chunk_bytes, rules.band(rules.chunk_bytes))
    raw = texts.to_pylist()
    n_words, n_repeat_words = _word_counts(texts)
    char_counts = np.array([_character_counts(text) for text in raw]).T
    byte_counts = np.array(
        [_compression_counts(text, compress, *chunk_args) for text in raw]
    ).T
    return pa.StructArray.from_arrays(
        [n_words, *char_counts, n_repeat_words, *byte_counts], _COUNTS
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each document, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs at least twice in the text;
    - `n_bytes`, `compressed_bytes` and their `compression_ratio`, which is null for an empty text;
    - `n_chunks`, `n_repetitive_chunks` and `n_noisy_chunks`, all 0 for a text of one chunk or less;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `reason`: the first failed rule, if any, and `kept`: whether all rules passed.

    Rows are evaluated independently, so duplicates are preserved and ids may be null or absent.
    Null text is treated as empty and fails the word count. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _COUNTS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(batch, rules) for batch in batches.slice_by_bytes(texts)]
        )

    band = F.lit(None)
    for from_bytes, *limits in rules.bands:
        band = F.when(F.col("n_bytes") >= from_bytes, F.lit(limits)).otherwise(band)
    ratio = F.try_divide("compressed_bytes", "n_bytes")
    is_short = F.col("n_words") < rules.least_words
    too_many_repeats = 100 * F.col(
        "n_repeat_words"
    ) > rules.most_repeat_percent * F.col("n_words")
    n_outliers = F.col("n_repetitive_chunks") + F.col("n_noisy_chunks")
    reason = (
        F.when(is_short, "too_few_words")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < band[0], "repetitive")
        .when(ratio > band[1], "incompressible")
        .when(
            100 * n_outliers > rules.most_odd_chunk_percent * F.col("n_chunks"),
            "odd_chunks",
        )
    )
    metrics_df = docs.select(
        *other_columns(docs, _COUNTS), F.inline(F.array(metrics_udf(utf8())))
    )
    return metrics_df.withColumns(
        {
            "compression_ratio": ratio,
            "base_failed": is_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with their original columns."""
    return unnest_columns(
        evaluate_quality(nest_columns(docs), rules).filter("kept"), like=docs
    )
