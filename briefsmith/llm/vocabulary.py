"""Broadcast a Hugging Face `tokenizers` file to the executors and apply it to Arrow batches.

The library does all encoding, but spends most of its time on pre-tokenization and per-word
overhead. When a tokenizer is known never to cross certain word boundaries, texts are split there
and each worker caches the encoded words. The token ids match those from encoding the whole text.
"""

import hashlib
import json
import os
import re
import string
from array import array
from collections.abc import Callable
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from briefsmith.llm import batches

FOLDER_VARIABLE = "TOKENIZER_DIR"

# Larger chunks have a lower proportion of distinct words to encode.
PIECE_BYTES = 4 << 20

# Pre-tokenizer pattern and normalizers for lowercase BPE with end-of-word suffixes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
# Possible UTF-8 lead bytes of whitespace and control characters.
_SPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = ".,;:!?"
# A single run of Latin letters, unaffected by Unicode composition and pre-tokenizer splitting.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_BYTE_LEVEL, _WORD_LEVEL = "bytes", "words"
_MAX_CACHED_WORDS = 200_000
_MAX_CACHED_WORD_LENGTH = 64


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _has_plain_additions(config: dict) -> bool:
    """Check that added tokens match verbatim, start with a non-letter and contain no delimiters."""
    return not any(
        any(token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
        or token["content"][0].isalpha()
        or set(token["content"]) & set(" \n" + _PUNCTUATION)
        for token in config["added_tokens"]
    )


def _is_byte_step(step: dict, splits: bool) -> bool:
    settings = (step["type"], step.get("add_prefix_space"), step.get("use_regex"))
    return settings == ("ByteLevel", False, splits)


def _is_byte_level_tokenizer(config: dict) -> bool:
    steps = _steps(config["pre_tokenizer"], "pretokenizers")
    return (
        not config["normalizer"]
        and len(steps) == 1
        and _is_byte_step(steps[0], splits=True)
    )


def _is_word_level_tokenizer(config: dict) -> bool:
    steps = _steps(config["pre_tokenizer"], "pretokenizers")
    split_step = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
    }
    return (
        all(
            step in _WORD_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and len(steps) == 2
        and steps[0] == split_step | {"invert": True}
        and _is_byte_step(steps[1], splits=False)
    )


def _detect_tokenizer_type(config: dict) -> str | None:
    """Return the pre-tokenization scheme (byte-level or word-level), or None if unrecognized."""
    if not _has_plain_additions(config):
        return None
    return (
        _BYTE_LEVEL
        if _is_byte_level_tokenizer(config)
        else _WORD_LEVEL if _is_word_level_tokenizer(config) else None
    )


def _cut_tables(config: dict) -> tuple[bytes, bytes]:
    """Build bitmask lookup tables for adjacent byte pairs; a shared bit marks a safe split point.

    Mask 1 splits before the last whitespace preceding a word, and mask 2 between a letter or digit
    and punctuation. Unrecognized tokenizers get no split points.
    """
    left_masks, right_masks = np.zeros((2, 256), np.uint8)
    if _detect_tokenizer_type(config):
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        left_masks[list(b" \n")] = 1
        left_masks[list((string.ascii_letters + string.digits).encode())] = 2
        right_masks[:] = 1
        right_masks[[*_SPACE_LEAD_BYTES, *added_lead_bytes]] = 0
        right_masks[list(_PUNCTUATION.encode())] |= 2
    return left_masks.tobytes(), right_masks.tobytes()


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode mapping used by byte-level vocabularies, indexed by byte value."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra_code_points = count(0x100)
    return "".join(
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(0x100)
    )


class Vocabulary:
    """Encodes text without adding special tokens, truncating or padding, and decodes all token ids.

    `file` is a path, or a file name in `folder`, which defaults to the TOKENIZER_DIR environment
    variable. Only the driver needs access to the file.
    """

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        content = Path(folder or os.environ.get(FOLDER_VARIABLE, ""), file).read_text(
            "utf-8"
        )
        config = json.loads(content)
        if config["model"].get("dropout"):
            raise ValueError(
                f"{file} drops merges at random, so a text has no fixed ids"
            )
        version_input = f"tokenizers {tokenizers.__version__}\n{content}"
        self.version = hashlib.sha256(version_input.encode()).hexdigest()
        self.size = max(tokenizers.Tokenizer.from_str(content).get_vocab().values()) + 1
        self.longest_addition = max(
            (len(token["content"].encode()) for token in config["added_tokens"]),
            default=0,
        )
        self._kind = _detect_tokenizer_type(config)
        self.is_byte_level = (
            self._kind == _BYTE_LEVEL
            and config["model"].get("type") == "BPE"
            and (config["decoder"] or {}).get("type") == "ByteLevel"
        )
        self._cut_tables = _cut_tables(config)
        # Workers reuse a broadcast value across tasks, so it also serves as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"content": content, "words": {}})

    def _once_per_worker(self, key: str, factory):
        state = self._shared.value
        if key not in state:
            state[key] = factory()
        return state[key]

    def _load(self) -> tokenizers.Tokenizer:
        # Default to one thread, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self._shared.value["content"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return self._once_per_worker("tokenizer", self._load)

    def _spell_tokens(self) -> pa.BinaryArray:
        unicode_to_byte = {
            ord(character): byte for byte, character in enumerate(_byte_alphabet())
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()

        def get_token_bytes(token_id: int) -> bytes:
            token = self._tokenizer.id_to_token(token_id) or ""
            if token_id in added_tokens:
                return token.encode()
            return token.translate(unicode_to_byte).encode("latin-1")

        return pa.array([*map(get_token_bytes, range(self.size)), b""], pa.binary())

    def spellings(self, ids: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each token id in a byte-level vocabulary; empty for unknown ids."""
        lookup_table = self._once_per_worker("spellings", self._spell_tokens)
        return lookup_table.take(np.minimum(ids.astype(np.uint32), self.size))

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        left_masks, right_masks = (
            np.frombuffer(raw.translate(table), np.uint8) for table in self._cut_tables
        )
        shared_bits = left_masks[:-1] & right_masks[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = shared_bits == 1
        is_boundary[1:-1] |= shared_bits == 2
        # Don't treat a text's trailing space as a prefix of the next text's first word.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _word_encoder(self) -> Callable[[bytes], list[int]]:
        tokenizer = self._tokenizer
        is_word_level = self._kind == _WORD_LEVEL
        tokenize = tokenizer.model.tokenize
        alphabet = _byte_alphabet()

        def encode_word(word: bytes) -> list[int]:
            text = word.decode(errors="replace")
            if not (self._kind and _PLAIN_WORD.fullmatch(text)):
                return tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            # The word needs no further pre-tokenization, so pass it directly to the model.
            normalized = text.lstrip().lower().encode() if is_word_level else word
            return [
                token.id
                for token in tokenize(normalized.decode("latin-1").translate(alphabet))
            ]

        return encode_word

    def _encode_words(self, words: list[bytes]) -> pa.BinaryArray:
        cache = self._shared.value["words"]
        encode_word = self._word_encoder()
        # Evict the newest entries first, since the earliest words tend to be the most frequent.
        while len(cache) > _MAX_CACHED_WORDS:
            cache.popitem()
        packed_ids = list(map(cache.get, words))
        for index in [index for index, ids in enumerate(packed_ids) if ids is None]:
            word = words[index]
            packed_ids[index] = array("i", encode_word(word)).tobytes()
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = packed_ids[index]
        return pa.array(packed_ids, pa.large_binary())

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and per-text offsets."""
        data, text_offsets = batches.buffers(texts)
        boundaries = self._word_offsets(data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        packed_ids = self._encode_words(words.dictionary.to_pylist()).take(
            words.indices
        )
        id_bytes, word_offsets = batches.buffers(packed_ids)
        # Arrow's pool would otherwise retain the freed hash table memory while the worker is idle.
        pa.default_memory_pool().release_unused()
        return (
            id_bytes.view(np.int32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _text_of(self, ids: np.ndarray) -> str:
        if self.is_byte_level:
            return str(batches.buffers(self.spellings(ids))[0], "utf-8", "replace")
        return self._tokenizer.decode(ids[ids >= 0].tolist(), skip_special_tokens=False)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        rows = (ids.values.fill_null(self.size).to_numpy() for ids in id_lists)
        return pa.array(map(self._text_of, rows), pa.string(), size=len(id_lists))
