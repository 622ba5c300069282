"""A persisted two-level vector index for nearest-neighbor joins between two large tables.

K-means clusters the table into regions, up to about twice the cube root of the row count. Centroids
are fitted on a bounded sample, and every row is assigned to one. Each region is hash-partitioned
into bounded blocks, each clustered into cells and stored as a file of keys and packed vectors.

Queries are shuffled once, into bounded batches that probe mostly the same regions. Each batch reads
its candidate blocks one at a time and compares only the candidate cells. Neither side is
replicated, so shuffle and storage sizes grow with the sum of the table sizes, not their product.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from briefsmith.functions.draws import random_bits, random_index
from briefsmith.operators import cells, clusters, vectors
from briefsmith.runtime import filesystem
from briefsmith.runtime.frames import save
from briefsmith.runtime.scratch import checkpoint

TILE_ROWS = 32_768

# Pairs of row indices into a query batch and a block of entries that those rows probe.
Tiles = Iterator[tuple[np.ndarray, pa.Table]]

_CENTER_PASSES = 8
_LEAST_SAMPLE_ROWS = 16_384
_SAMPLE_ROWS_PER_REGION = 128
_LANES_PER_CORE, _LEAST_LANE_ROWS = 2, 128
_BATCH_ROWS, _BUFFER_BYTES = 1024, 1 << 20


def _count_by_region(df: DataFrame, n_regions: int) -> np.ndarray:
    counts = np.zeros(n_regions, np.int64)
    for region, count in df.groupBy("region").count().collect():
        counts[region] = count
    return counts


def _with_region_values(df: DataFrame, **values: np.ndarray) -> DataFrame:
    """Add columns that have one value per region, using a broadcast join."""
    n_regions = len(next(iter(values.values())))
    lookup = pa.table({"region": np.arange(n_regions, dtype=np.int32), **values})
    return df.join(F.broadcast(df.sparkSession.createDataFrame(lookup)), "region")


def _limit_duplicate_vectors(entries: pa.Table, key: Sequence[str], k: int) -> pa.Table:
    """Sort entries by key and keep the first `k` for each distinct `vector`."""
    entries = entries.sort_by(
        [(name, "ascending") for name in key], null_placement="at_start"
    )
    return entries.take(vectors.first_copies(vectors.to_matrix(entries["vector"]), k))


def _assign_regions(
    table: DataFrame, key: list[str], k: int, centers: np.ndarray
) -> DataFrame:
    """Return key, packed `vector` and `region`, with at most `k` copies of a vector per batch."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = vectors.to_matrix(batch["embedding"])
            distances = (
                vectors.squared_distances(chunk, centers)
                for chunk in cells.runs(points)
            )
            region = np.concatenate(
                [chunk.argmin(axis=1) for chunk in distances], dtype=np.int32
            )
            keys = {name: batch[name] for name in key}
            entries = pa.table(
                {**keys, "vector": vectors.to_packed(points), "region": region}
            )
            yield from _limit_duplicate_vectors(entries, key, k).to_batches()

    schema = table.select(
        *key, F.lit(b"").alias("vector"), F.lit(0).alias("region")
    ).schema
    return table.select(*key, "embedding").mapInArrow(
        assign_batches, schema.toNullable()
    )


def _region_margins(entries: DataFrame, centers: np.ndarray) -> np.ndarray:
    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[vectors.Arrays]:
        for batch in batches:
            points = vectors.to_matrix(batch["vector"])
            yield {
                "margins": cells.margins(
                    points, batch["region"].to_numpy(), centers, centers
                )
            }

    shapes = {"margins": (len(centers), len(centers))}
    return vectors.reduce_arrays(entries, compute_margins, shapes, np.minimum)[
        "margins"
    ]


def _fit_regions(
    table: DataFrame, key: Sequence[str], n_rows: int, tile_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the region centroids and each region's block count, estimated from a sample."""
    # Regions must be large enough to amortize the overhead of probing them.
    n_regions = math.ceil(min(n_rows / tile_rows, 2 * math.cbrt(n_rows))) + 1
    step = max(
        n_rows // max(_LEAST_SAMPLE_ROWS, _SAMPLE_ROWS_PER_REGION * n_regions), 1
    )
    sample = (
        checkpoint(table.filter(random_index(step, "center", key) == 0))
        if step > 1
        else table
    )
    model = clusters.fit(sample, n_regions, _CENTER_PASSES, tries=1)
    centers = np.array(model.clusterCenters())
    estimated_sizes = step * np.array(model.summary.clusterSizes[: len(centers)])
    return centers, np.maximum(-(-estimated_sizes // tile_rows), 1)


def _build(
    table: DataFrame, key: list[str], k: int, n_rows: int, tile_rows: int, folder: str
) -> None:
    """Write `entries`, then `regions`, whose success marker indicates that both are complete."""

    def assign_cells(block: pa.Table) -> pa.Table:
        block = _limit_duplicate_vectors(block, key, k)
        cell_ids = cells.divide(vectors.to_matrix(block["vector"]))
        return block.append_column("cell", pa.array(cell_ids, pa.int32()))

    centers, n_blocks = _fit_regions(table, key, n_rows, tile_rows)
    df = _with_region_values(_assign_regions(table, key, k, centers), block=n_blocks)
    # Hash duplicate vectors to the same block, so copies that cannot be in the top k are dropped.
    df = df.withColumn(
        "block", F.pmod(random_bits("block", ["vector"]), F.col("block"))
    )
    schema = df.withColumn("cell", F.lit(None).cast("int")).schema
    block_key = ["region", "block"]
    blocks = df.repartition(2 * int(n_blocks.sum()), *block_key).groupBy(*block_key)
    clustered = blocks.applyInArrow(assign_cells, schema).sortWithinPartitions(
        *block_key, *key
    )
    entries = save(
        clustered, filesystem.join(folder, "entries"), partition_by=block_key
    )

    sizes = _count_by_region(entries, len(centers))
    margins = _region_margins(entries, centers)
    summary = {"size": sizes, "center": list(centers), "margins": list(margins)}
    regions = table.sparkSession.createDataFrame(
        pa.table({"region": range(len(sizes)), **summary})
    )
    writer = (
        regions.coalesce(1)
        .write.mode("overwrite")
        .options(**filesystem.SUCCESS_MARKER_OPTIONS)
    )
    writer.parquet(filesystem.join(folder, "regions"))


def _iter_query_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch a task's rows into tables of at most `n_rows` rows."""
    buffered = []
    for batch in batches:
        remaining = pa.Table.from_batches([*buffered, batch])
        while len(remaining) >= n_rows:
            yield remaining.slice(0, n_rows)
            remaining = remaining.slice(n_rows)
        buffered = remaining.to_batches() if len(remaining) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _read_block(arrow_fs: fs.FileSystem, path: str) -> pa.Table:
    with pq.ParquetFile(path, filesystem=arrow_fs, buffer_size=_BUFFER_BYTES) as file:
        batches = file.iter_batches(_BATCH_ROWS, use_threads=False)
        return pa.Table.from_batches(batches).combine_chunks()


def _read_tiles(query_batch: pa.Table, uri: str) -> Tiles:
    arrow_fs, folder = fs.FileSystem.from_uri(uri)
    requested = query_batch["regions"].combine_chunks()
    regions = requested.flatten().to_numpy()
    rows = requested.value_parent_indices().to_numpy()
    probe_counts = np.bincount(regions)
    # Read the most probed regions first, as they are the most likely to tighten distance bounds.
    for region in np.argsort(-probe_counts, kind="stable")[
        : np.count_nonzero(probe_counts)
    ]:
        selector = fs.FileSelector(
            filesystem.join(folder, f"region={region}"), recursive=True
        )
        for file in sorted(
            arrow_fs.get_file_info(selector), key=lambda file: file.path
        ):
            if file.is_file and not file.base_name.startswith(("_", ".")):
                yield rows[regions == region], _read_block(arrow_fs, file.path)
                pa.default_memory_pool().release_unused()


class RegionIndex:
    """An index of a non-empty table, whose `entries` each have a `region`, `block` and `cell`.

    The index is stored under `path` in a directory named after the table's checksum and the index
    settings. It is built if missing or incomplete, so a changed table never uses a stale index.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        k: int,
        path: str,
        tile_rows: int = TILE_ROWS,
    ):
        spark = table.sparkSession
        self.key = list(key)
        self.k = k
        self.tile_rows = tile_rows
        n_rows, checksum = table.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*key, "embedding"))
        ).first()
        fingerprint = f"{n_rows}-{checksum % (1 << 64):016x}-{k}-{tile_rows}"
        folder = filesystem.join(path, f"blocks-{fingerprint}")
        if not filesystem.is_write_complete(spark, filesystem.join(folder, "regions")):
            _build(table, self.key, k, n_rows, tile_rows, folder)
        self.entries, regions_df = (
            spark.read.parquet(filesystem.literal(filesystem.join(folder, name)))
            for name in ("entries", "regions")
        )
        self._uri = filesystem.to_arrow_uri(spark, filesystem.join(folder, "entries"))
        # Safe to collect: one row per region, or about two thousand for a billion vectors.
        regions = regions_df.toArrow().sort_by("region")
        self.sizes = regions["size"].to_numpy()
        centers, margins = (
            vectors.to_matrix(regions[name]) for name in ("center", "margins")
        )
        self._partition = spark.sparkContext.broadcast((centers, centers, margins))

    def nearest_regions(self, queries: DataFrame) -> DataFrame:
        """Return each `query`, its `vector` and enough nearest `regions` to cover `k` entries."""
        partition = self._partition
        sizes = self.sizes
        k = self.k

        def probe_chunk(embeddings: pa.Array) -> pa.Array:
            points = vectors.to_matrix(embeddings)
            order = vectors.squared_distances(points, partition.value[0]).argsort(
                axis=1
            )
            selected = (np.cumsum(sizes[order], axis=1) - sizes[order] < k) & (
                sizes[order] > 0
            )
            regions = vectors.to_list_array(
                order[selected].astype(np.int32), selected.sum(axis=1)
            )
            packed = vectors.to_packed(points)
            return pa.StructArray.from_arrays([packed, regions], ["vector", "regions"])

        @F.arrow_udf("vector binary, regions array<int>")
        def probe_udf(embeddings: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(map(probe_chunk, cells.runs(embeddings))))

        return queries.withColumn("probe", probe_udf("embedding")).select(
            "query", "probe.*"
        )

    def regions_within(self, bound: Column, visited: Column, reach: float) -> Column:
        """Return regions not yet `visited` that may contain an entry within the squared `bound`."""
        partition = self._partition
        is_nonempty = self.sizes > 0

        def probe_chunk(packed: pa.Array, bounds: pa.Array, seen: pa.Array) -> pa.Array:
            queries = vectors.to_matrix(packed)
            regions = cells.CellPartition(*partition.value)
            selected = is_nonempty & regions.within(queries, bounds.to_numpy(), reach)
            selected[
                seen.value_parent_indices().to_numpy(), seen.flatten().to_numpy()
            ] = False
            return vectors.to_list_array(
                selected.nonzero()[1].astype(np.int32), selected.sum(axis=1)
            )

        @F.arrow_udf("array<int>")
        def probe_udf(packed: pa.Array, bounds: pa.Array, seen: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(probe_chunk, *map(cells.runs, (packed, bounds, seen))))
            )

        return probe_udf("vector", bound, visited)

    def in_lanes(self, probes: DataFrame, n_probes: int) -> DataFrame:
        """Range-partition probes evenly, colocating them by nearest region and then by vector."""
        cores = probes.sparkSession.sparkContext.defaultParallelism
        min_partitions = min(_LANES_PER_CORE * cores, n_probes // _LEAST_LANE_ROWS + 1)
        # Target half a batch per partition, so a skewed range still reads each block only once.
        n_partitions = max(min_partitions, math.ceil(2 * n_probes / self.tile_rows))
        range_keys = F.get("regions", 0), F.xxhash64("vector"), "query"
        return probes.repartitionByRange(n_partitions, *range_keys)

    def map_lanes(
        self,
        probes: DataFrame,
        func: Callable[[pa.Table, Tiles], Iterable[pa.Table]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to each batch of `probes` and the blocks of the `regions` it lists.

        This does not shuffle, and skips regions that no row in the batch probes.
        """
        uri, tile_rows = self._uri, self.tile_rows

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_batch in _iter_query_batches(batches, tile_rows):
                for result in func(query_batch, _read_tiles(query_batch, uri)):
                    yield from result.to_batches(_BATCH_ROWS)

        return probes.mapInArrow(process_partition, schema)

    def join(
        self,
        probes: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `compare` per tile, pairing each query once with each block of its `regions`."""

        def compare_tiles(query_batch: pa.Table, tiles: Tiles) -> Iterator[pa.Table]:
            return (compare(query_batch.take(rows), entries) for rows, entries in tiles)

        return self.map_lanes(probes, compare_tiles, schema)
