"""Store token ids in flat binary shards, with constant-time lookup by document id.

    shards/tokens-N-*.bin   raw little-endian token ids, sorted by ascending `doc_id`
    index/keys-N-*.mph      the pilots of a minimal perfect hash, followed by one entry per key
    manifest-N/             a Parquet table of these files; readers use the latest complete one

Keys are hash-partitioned, so that each index partition is built by one task. An entry holds a
key's fingerprint and the location of its token ids, but not the key itself. Fetching a document
takes three reads regardless of store size: a pilot, an index entry and the token ids.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.llm import batches, perfect_hash, ranges
from briefsmith.llm.columns import long_id, utf8
from briefsmith.llm.hashing import mix
from briefsmith.llm.storage import (
    DraftFile,
    read_latest_manifest,
    open_file,
    publish_manifest,
    stored,
)
from briefsmith.llm.vocabulary import PIECE_BYTES, Vocabulary
from briefsmith.runtime import filesystem
from briefsmith.runtime.bounded import broadcast_if_small, collect_bounded
from briefsmith.runtime.session import parallelism

SHARD_TEXT_BYTES = 64 << 20
KEYS_PER_PART = 1 << 20

_MIN_KEYS_PER_PART = 128
_MAX_FILES = 500_000
_PILOT_DTYPE = np.dtype("<i4")
_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens int"
_MANIFEST_COLUMNS = ("kind", "number", "file", "n_items", "item_bytes")
_LOCATIONS_PER_BATCH = 1 << 16


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document ids bijectively, so that a missing key never collides with a stored one."""
    return mix(doc_ids.astype(np.uint64))


def _parts(doc_ids: np.ndarray, n_parts: int) -> np.ndarray:
    return (_fingerprints(doc_ids) % np.uint64(n_parts)).astype(np.int32)


def _part(n_parts: int) -> Column:
    @F.arrow_udf("int")
    def assign_partition(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_parts(doc_ids.fill_null(0).to_numpy(), n_parts))

    return assign_partition("doc_id").alias("part")


def _encode_payloads(
    texts: DataFrame, vocabulary: Vocabulary, end_id: int, id_bytes: int
) -> DataFrame:
    def encode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.pieces(record_batches, "content", PIECE_BYTES):
            ids, offsets = vocabulary.encode(chunk["content"])
            terminated_ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            payloads = batches.to_binary_array(
                terminated_ids, offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "payload": payloads})

    return texts.mapInArrow(encode_batches, "doc_id bigint, payload binary")


def _deduplicate_by_id(
    texts: DataFrame, encode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Encode texts and keep the minimum payload per `doc_id`. Only duplicate ids are aggregated."""
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return encode(texts)
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicates = encode(texts.join(duplicate_ids, "doc_id", "left_semi"))
    deduplicated = duplicates.groupBy("doc_id").agg(F.min("payload").alias("payload"))
    return encode(texts.join(duplicate_ids, "doc_id", "left_anti")).union(deduplicated)


def _write_shards(payloads: DataFrame, folder_uri: str, id_bytes: int) -> DataFrame:
    """Write each sorted range as one shard, and return every document's location and file name."""

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = batches.iter_key_runs(
            batches.pieces(record_batches, "payload", PIECE_BYTES), "range_no"
        )
        for shard, shard_runs in groupby(runs, itemgetter(0)):
            temp_file = DraftFile(folder_uri)
            doc_ids = []
            sizes = []
            for _, chunk in shard_runs:
                data, offsets = batches.buffers(chunk["payload"])
                temp_file.write(data.tobytes())
                # Copy the ids: a view would keep the whole batch's payloads in memory.
                doc_ids.append(chunk["doc_id"].to_numpy().copy())
                sizes.append(np.diff(offsets) // id_bytes)
            n_tokens = np.concatenate(sizes).astype(np.int32)
            locations = {
                "doc_id": np.concatenate(doc_ids),
                "shard": np.full(len(n_tokens), shard, np.int32),
                "offset": batches.sizes_to_offsets(n_tokens)[:-1],
                "n_tokens": n_tokens,
                "file": pa.repeat(
                    temp_file.commit(f"tokens-{shard:06d}", ".bin"), len(n_tokens)
                ),
            }
            yield from pa.table(locations).to_batches(_LOCATIONS_PER_BATCH)

    return payloads.mapInArrow(write_partition, f"{_LOCATION_SCHEMA}, file string")


def _write_index(locations: DataFrame, folder_uri: str, n_parts: int) -> DataFrame:
    """Write all index partitions, including empty ones, and return their manifest rows."""

    def write_partition(
        group_key: tuple[pa.Scalar], rows: pa.Table, _: pa.Table
    ) -> pa.Table:
        keys = _fingerprints(rows["doc_id"].to_numpy())
        pilots = perfect_hash.find_pilots(np.sort(keys))
        slots = perfect_hash.slots(
            keys, pilots[perfect_hash.buckets(keys, len(keys))], len(keys)
        )
        entries = np.empty(len(keys), _ENTRY_DTYPE)
        entries["fingerprint"][slots] = keys
        for name in _ENTRY_DTYPE.names[1:]:
            entries[name][slots] = rows[name].to_numpy()
        temp_file = DraftFile(folder_uri)
        temp_file.write(pilots.astype(_PILOT_DTYPE).tobytes())
        temp_file.write(entries.tobytes())
        name = temp_file.commit(f"keys-{group_key[0].as_py():06d}", ".mph")
        return pa.table(
            {"number": pa.array(group_key), "file": [name], "n_items": [len(keys)]}
        )

    all_parts = locations.sparkSession.range(n_parts).select(
        F.col("id").cast("int").alias("part")
    )
    cogrouped = (
        locations.select("*", _part(n_parts))
        .groupBy("part")
        .cogroup(all_parts.groupBy("part"))
    )
    index_files = cogrouped.applyInArrow(
        write_partition, "number int, file string, n_items bigint"
    )
    return index_files.withColumns(
        {"kind": F.lit("index"), "item_bytes": F.lit(_ENTRY_DTYPE.itemsize)}
    )


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
):
    """Fetch items from an on-disk array with a single read spanning all requested indices."""
    min_index = int(indices.min())
    max_index = int(indices.max())
    data = file.read_at(
        (max_index - min_index + 1) * dtype.itemsize,
        base_offset + min_index * dtype.itemsize,
    )
    return np.frombuffer(data, dtype)[indices - min_index]


class TokenStore:
    """Reader for a token store. It holds only file names and sizes, and can be pickled."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = read_latest_manifest(spark, path).select(*_MANIFEST_COLUMNS)
        files = sorted(collect_bounded(manifest, "files in a token store", _MAX_FILES))
        shards = [row for row in files if row.kind == "shard"]
        starts = batches.sizes_to_offsets([row.n_items for row in shards]).tolist()
        self.n_tokens = starts[-1]
        self._uri = filesystem.to_arrow_uri(spark, path)
        self._parts = [(row.file, row.n_items) for row in files if row.kind == "index"]
        self._shards = {
            row.number: (row.file, start) for row, start in zip(shards, starts)
        }
        self._id_type = np.dtype(f"<u{shards[0].item_bytes}") if shards else None

    def _find(self, part: int, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids found in an index partition, along with their entries."""
        name, n_keys = self._parts[part]
        if not n_keys:
            return doc_ids[:0], np.empty(0, _ENTRY_DTYPE)
        keys = _fingerprints(doc_ids)
        with open_file(filesystem.join(self._uri, "index"), name) as file:
            pilots = _read_items(
                file, 0, _PILOT_DTYPE, perfect_hash.buckets(keys, n_keys)
            )
            entries_offset = perfect_hash.n_buckets(n_keys) * _PILOT_DTYPE.itemsize
            entries = _read_items(
                file,
                entries_offset,
                _ENTRY_DTYPE,
                perfect_hash.slots(keys, pilots, n_keys),
            )
        is_stored = entries["fingerprint"] == keys
        return doc_ids[is_stored], entries[is_stored]

    def _read_ids(
        self, shard: int, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate token id ranges from a shard, coalescing adjacent reads."""
        starts = offsets * self._id_type.itemsize
        ends = (offsets + sizes) * self._id_type.itemsize
        cumulative_gaps = offsets - batches.sizes_to_offsets(sizes)[:-1]
        with open_file(
            filesystem.join(self._uri, "shards"), self._shards[shard][0]
        ) as file:
            data = b"".join(
                file.read_at(ends[run_end - 1] - starts[run_start], starts[run_start])
                for run_start, run_end in pairwise(batches.run_offsets(cumulative_gaps))
            )
        if len(data) != (ends - starts).sum():
            raise OSError(f"{self._shards[shard][0]} is shorter than the index says")
        return np.frombuffer(data, self._id_type).astype("<u4")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is missing. Does not run a Spark job."""
        key = np.array([doc_id], np.int64)
        _, entries = self._find(_parts(key, len(self._parts))[0], key)
        if not len(entries):
            return None
        return self._read_ids(
            int(entries["shard"][0]), entries["offset"], entries["n_tokens"]
        )

    def _locate(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for part, runs in groupby(
            batches.iter_key_runs(record_batches, "part"), itemgetter(0)
        ):
            requested_ids = np.concatenate(
                [run["doc_id"].to_numpy() for _, run in runs]
            )
            doc_ids, entries = self._find(part, requested_ids)
            locations = {
                name: np.ascontiguousarray(entries[name])
                for name in _ENTRY_DTYPE.names[1:]
            }
            yield from pa.table({"doc_id": doc_ids} | locations).to_batches(
                _LOCATIONS_PER_BATCH
            )

    def _load(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, run in batches.iter_key_runs(record_batches, "shard"):
            output_offsets = batches.sizes_to_offsets(run["n_tokens"].to_numpy())[:-1]
            for start, end in pairwise(
                batches.run_offsets(output_offsets // batches.CHUNK_BYTES)
            ):
                offsets, sizes = (
                    run[name][start:end].to_numpy() for name in _ENTRY_DTYPE.names[2:]
                )
                ids = self._read_ids(shard, offsets, sizes)
                yield pa.record_batch(
                    {
                        "doc_id": run["doc_id"][start:end],
                        "start": self._shards[shard][1] + offsets,
                        "token_ids": batches.to_binary_array(
                            ids, batches.sizes_to_offsets(sizes)
                        ),
                    }
                )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each `doc_id` of `keys` in the index, and read its token ids from the shards.

        Returns one row per distinct id found, with `doc_id`, `start` (the total token count of all
        preceding documents in the store) and `token_ids` (packed little-endian unsigned 32-bit
        integers). Null and unknown ids are dropped.
        """
        return (
            keys.select(long_id())
            .dropna()
            .distinct()
            .select("doc_id", _part(len(self._parts)))
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, _LOCATION_SCHEMA)
            .repartitionById(max(self._shards, default=0) + 1, "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(self._load, "doc_id bigint, start bigint, token_ids binary")
        )


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each document, append `end_id`, and write the shards, index and manifest to `path`.

    Token ids take two bytes if they all fit, otherwise four. A null or empty text is stored as just
    `end_id`. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`,
    keeping the payload that sorts first bytewise. Other columns are ignored, and empty input
    produces an empty store. Files from an earlier store at `path` are left in place but are not
    listed in the new manifest.
    """
    spark = docs.sparkSession
    uri = filesystem.to_arrow_uri(spark, path)
    id_bytes = 2 if max(vocabulary.size - 1, end_id) < 1 << 16 else 4
    texts = docs.select(long_id(), utf8().alias("content")).dropna()
    sort_key = ranges.sort_position("doc_id")
    boundaries = ranges.sample_range_boundaries(
        texts, sort_key, F.octet_length("content"), shard_text_bytes
    )
    payloads = _deduplicate_by_id(
        texts, lambda df: _encode_payloads(df, vocabulary, end_id, id_bytes)
    )
    sorted_payloads = ranges.sort_into_ranges(payloads, sort_key, boundaries)
    locations = stored(
        _write_shards(sorted_payloads, filesystem.join(uri, "shards"), id_bytes)
    )

    n_keys = locations.count()
    min_parts = min(parallelism(spark), n_keys // _MIN_KEYS_PER_PART + 1)
    n_parts = max(math.ceil(n_keys / keys_per_part), min_parts)
    index = _write_index(locations.drop("file"), filesystem.join(uri, "index"), n_parts)
    shards = (
        locations.groupBy(F.col("shard").alias("number"), "file")
        .agg(F.sum("n_tokens").alias("n_items"))
        .withColumns({"kind": F.lit("shard"), "item_bytes": F.lit(id_bytes)})
    )
    publish_manifest(shards.unionByName(index), path)
    return TokenStore(spark, path)
