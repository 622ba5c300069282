"""Tokenize texts into word hashes, ignoring case and punctuation, and compare the sequences."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from briefsmith.llm import batches
from briefsmith.llm.hashing import span_hashes

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGE = range(0x3040, 0xA000)


def _casefold_code_point(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return ord(character.lower().casefold()[0]) if is_word_char else 0


# Maps each UTF-16 code unit to its case-folded value, or to 0 for word separators.
_CASEFOLD_TABLE = np.array(
    [_casefold_code_point(chr(unit)) for unit in range(1 << 16)], "<u2"
)


class WordHashes(NamedTuple):
    """Concatenated word hashes for a batch of texts, with the offsets of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of the text at `text_index`."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def hash_words(texts: pa.BinaryArray) -> WordHashes:
    """Tokenize UTF-8 texts and hash each word.

    A word is a run of letters, marks and digits in the Basic Multilingual Plane.
    """
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    utf16_texts = [f"{text} ".encode("utf-16-le") for text in decoded]
    code_units = _CASEFOLD_TABLE.take(np.frombuffer(b"".join(utf16_texts), "<u2"))
    is_word_char = code_units != 0
    is_non_cjk = is_word_char & (
        code_units - np.uint16(_CJK_RANGE.start) >= len(_CJK_RANGE)
    )
    continues_word = np.zeros(len(code_units) + 1, bool)
    continues_word[1:-1] = is_non_cjk[1:] & is_non_cjk[:-1]
    starts = 2 * np.flatnonzero(is_word_char & ~continues_word[:-1])
    ends = 2 * np.flatnonzero(is_word_char & ~continues_word[1:]) + 2
    offsets = np.searchsorted(
        starts, batches.sizes_to_offsets([len(text) for text in utf16_texts])
    )
    return WordHashes(span_hashes(code_units.view(np.uint8), starts, ends), offsets)


class Pattern:
    """A word sequence with precomputed position bitmasks for repeated comparisons."""

    def __init__(self, words: Sequence[int]):
        self.words = list(words)
        self._places: dict[int, int] = {}
        for position, word in enumerate(self.words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def __len__(self) -> int:
        return len(self.words)

    def common_subsequence(self, other_words: Sequence[int]) -> int:
        """Return the longest common subsequence (LCS) length, using a bit-parallel algorithm."""
        row = full_mask = (1 << len(self)) - 1
        for position_mask in filter(None, map(self._places.get, other_words)):
            matches = row & position_mask
            row = (row + matches | row - matches) & full_mask
        return len(self) - row.bit_count()

    def closest_subsequence(self, other_words: Sequence[int], window_size: int) -> int:
        """Return the maximum LCS length over any `window_size` consecutive `other_words`."""
        starts = [
            start for start, word in enumerate(other_words) if word in self._places
        ]
        n_matches = np.searchsorted(starts, np.add(starts, window_size)) - np.arange(
            len(starts)
        )
        max_length = upper_bound = 0
        # Sliding to the next matching word can only grow the LCS by the words entering the window.
        for start, match_delta in zip(starts, np.diff(n_matches, prepend=1).tolist()):
            upper_bound += match_delta + 1
            if upper_bound > max_length:
                upper_bound = self.common_subsequence(
                    other_words[start : start + window_size]
                )
                max_length = max(max_length, upper_bound)
        return max_length

    def shares_run(self, other_words: Sequence[int], n_words: int) -> bool:
        """Return whether the two sequences share an n-gram of length `n_words`."""

        def iter_ngrams(words: Sequence[int]):
            return zip(*(words[offset:] for offset in range(n_words)))

        return not set(iter_ngrams(self.words)).isdisjoint(iter_ngrams(other_words))
