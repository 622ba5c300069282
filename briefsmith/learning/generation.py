"""Language model export and text generation from an exported model.

The export is partitioned by context. Each task loads partitions on demand and holds a few in an
LRU cache, so a model of any size can generate text without being collected or broadcast.
"""

import zlib
from array import array
from bisect import bisect_left
from functools import lru_cache, partial

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.functions.draws import SEED
from briefsmith.learning.language_model import (
    COUNTS_SCHEMA,
    CUE_SHARPNESS,
    KIND_WEIGHTS,
    response_marker,
)
from briefsmith.learning.tallies import CUE_KIND, CUE_SPAN, KIND_SHIFT, TOKEN_BITS
from briefsmith.operators.inference import ModelLoader, Settings, Tagged
from briefsmith.operators.tokens import Vocabulary
from briefsmith.runtime import filesystem
from briefsmith.runtime.frames import save
from briefsmith.runtime.scratch import checkpoint

PART_ROWS = 1_000_000

_PART_CACHE_SIZE = 16
_CHOICE_CACHE_SIZE = 8192
_CONTEXT_CACHE_SIZE = 65_536


def export_model(
    model: DataFrame, path: str, rows_per_partition: int = PART_ROWS
) -> DataFrame:
    """Write the model to `path`, overwriting any previous export, and read it back."""
    model = checkpoint(model)
    # An odd modulus makes the partition depend on every token in the packed context.
    n_parts = model.count() // rows_per_partition | 1
    partition_cols = {"n_parts": F.lit(n_parts), "part": F.col("context") % n_parts}
    partitioned = model.withColumns(partition_cols).repartition("part")
    save(
        partitioned.sortWithinPartitions("part", "context", "token"),
        path,
        partition_by=list(partition_cols),
    )
    return load_model(model.sparkSession, path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported model."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(
        filesystem.literal(path), recursiveFileLookup=True
    )


def _contexts(history: tuple[int, ...], cues: tuple[int, ...]) -> list[int]:
    """Return the model's packed context keys for the token after `history`, empty context first."""

    def pack_context(kind: int, tokens: list[int]) -> int:
        fields = (
            token + 1 << TOKEN_BITS * position for position, token in enumerate(tokens)
        )
        return sum(fields, kind << KIND_SHIFT)

    recent_tokens = [*reversed(history), -1]
    cue_contexts = [pack_context(CUE_KIND, [*recent_tokens[:2], cue]) for cue in cues]
    return [
        pack_context(kind, recent_tokens[:kind]) for kind in range(CUE_KIND)
    ] + cue_contexts


class _Generator:
    """Samples completions from an exported model. Sampling is deterministic for a given prompt."""

    def __init__(
        self, uri: str, n_parts: int, tokenizer_proto: bytes, marker: int, seed: int
    ):
        self._system, self._folder = fs.FileSystem.from_uri(uri)
        self._n_parts = n_parts
        self._marker = marker
        self._seed = seed
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer_proto
        )
        self._part = lru_cache(_PART_CACHE_SIZE)(self._read_part)
        self._masses = lru_cache(_CONTEXT_CACHE_SIZE)(self._weigh_context)
        self._common = lru_cache(self._weigh_common)
        self._leaders = lru_cache(_CONTEXT_CACHE_SIZE)(self._weigh_leaders)
        self._choices = lru_cache(_CHOICE_CACHE_SIZE)(self._weigh_choices)

    def _read_part(self, partition_id: int) -> list[np.ndarray]:
        path = filesystem.join(
            self._folder, f"n_parts={self._n_parts}", f"part={partition_id}"
        )
        if self._system.get_file_info(path).type == fs.FileType.NotFound:
            return [np.empty(0, int)] * 3
        table = pq.read_table(path, filesystem=self._system, partitioning=None).sort_by(
            "context"
        )
        return [table[name].to_numpy() for name in ("context", "token", "n")]

    def _weigh_context(self, context: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens observed after a context and their unnormalized probability masses."""
        contexts, tokens, counts = self._part(context % self._n_parts)
        rows = slice(*contexts.searchsorted([context, context + 1]))
        kind = context >> KIND_SHIFT
        probs = counts[rows] / counts[rows].sum()
        confidence = probs.max(initial=0) ** CUE_SHARPNESS if kind == CUE_KIND else 1
        return tokens[rows].copy(), KIND_WEIGHTS[kind] * confidence * probs

    def _weigh_common(self, inv_temp: float) -> tuple[np.ndarray, float, float]:
        """Return the unigram masses, their maximum, and their total sampling weight.

        Sampling weights are relative to the maximum and scaled by temperature.
        """
        mass = np.bincount(*self._masses(0), minlength=self._processor.vocab_size())
        return mass, mass.max(), ((mass[mass > 0] / mass.max()) ** inv_temp).sum()

    def _weigh_leaders(self, history: tuple, cues: tuple, inv_temp: float) -> tuple:
        """Return the top tokens, their cumulative weights, and the total weight of all tokens.

        This avoids scanning the vocabulary: tokens that the longer contexts raise above the
        maximum unigram mass always rank ahead of all others.
        """
        unigram_mass, max_unigram, unigram_total = self._common(inv_temp)
        context_tokens, context_masses = zip(
            *map(self._masses, _contexts(history, cues)[1:])
        )
        tokens = np.unique(np.concatenate(context_tokens))
        indices = tokens.searchsorted(np.concatenate([tokens, *context_tokens]))
        base_mass = unigram_mass[tokens]
        mass = np.bincount(indices, np.concatenate([base_mass, *context_masses]))
        max_mass = mass.max(initial=max_unigram)
        weights = (mass / max_mass) ** inv_temp
        top_indices = np.flatnonzero(mass > max_unigram)
        remaining_weight = (
            unigram_total * (max_unigram / max_mass) ** inv_temp
            - ((base_mass / max_mass) ** inv_temp).sum()
        )
        top_indices = top_indices[np.argsort(-mass[top_indices], kind="stable")]
        cum_weights = array(
            "f", weights[top_indices].cumsum().astype(np.float32).tobytes()
        )
        return (
            tokens[top_indices],
            cum_weights,
            np.float32(weights.sum() + remaining_weight),
        )

    def _weigh_choices(
        self, history: tuple, cues: tuple, inv_temp: float, top_p: float
    ) -> tuple:
        """Return the top-p candidate tokens, most likely first, and their cumulative weights."""
        context_tokens, context_masses = zip(
            *map(self._masses, _contexts(history, cues))
        )
        mass = np.bincount(
            np.concatenate(context_tokens), np.concatenate(context_masses)
        )
        tokens = np.flatnonzero(mass)
        tokens = tokens[np.argsort(-mass[tokens], kind="stable")]
        cum_weights = np.cumsum((mass[tokens] / mass.max()) ** inv_temp)
        nucleus_size = cum_weights.searchsorted(top_p * cum_weights[-1]) + 1
        return tokens[:nucleus_size].astype(np.int32), cum_weights[
            :nucleus_size
        ].astype(np.float32)

    def _draw(
        self, ids: list[int], random_value: np.float32, inv_temp: float, top_p: float
    ) -> int:
        history = tuple(ids[1 - CUE_KIND :])
        cues = tuple(sorted(set(ids))) if self._marker in ids[-CUE_SPAN:] else ()
        if top_p == 1:
            tokens, cum_weights, total = self._leaders(history, cues, inv_temp)
            if (index := bisect_left(cum_weights, float(random_value * total))) < len(
                cum_weights
            ):
                return int(tokens[index])
        tokens, cum_weights = self._choices(history, cues, inv_temp, top_p)
        return int(tokens[cum_weights.searchsorted(random_value * cum_weights[-1])])

    def __call__(self, prompt: str, settings: Settings) -> str:
        ids = [self._processor.bos_id(), *self._processor.encode(prompt)]
        prompt_length = len(ids)
        rng = np.random.default_rng([self._seed, zlib.crc32(prompt.encode())])
        inv_temp = 1 / max(settings.temperature, 1e-6)
        top_p = settings.top_p or 1.0
        for random_value in np.float32(
            rng.random(settings.max_new_tokens if self._n_parts else 0)
        ):
            ids.append(self._draw(ids, random_value, inv_temp, top_p))
        return self._processor.decode(ids[prompt_length:])


def make_model_loader(
    spark: SparkSession, path: str, vocabulary: Vocabulary, seed: int = SEED
) -> ModelLoader:
    """Return a loader of the exported model for generation jobs, tagged with a content checksum.

    An empty model generates empty strings.
    """
    partition_dirs = filesystem.names(spark, path, "n_parts=*")
    n_parts = int(partition_dirs[0].partition("=")[2]) if partition_dirs else 0
    model = load_model(spark, path)
    checksum = model.agg(F.bit_xor(F.xxhash64(*model.columns))).first()[0]
    uri = filesystem.to_arrow_uri(spark, path)
    marker = response_marker(vocabulary)
    load = partial(_Generator, uri, n_parts, vocabulary.serialized, marker, seed)
    return Tagged(load, f"{checksum}:{seed}:{zlib.crc32(vocabulary.serialized)}")
