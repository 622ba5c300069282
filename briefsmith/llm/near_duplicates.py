"""Near-duplicate detection using SuperMinHash, LSH banding, Jaccard verification and union-find.

1. Documents with identical shingle sets are collapsed into one node with one signature.
2. Signatures are split into bands. Nodes that match in a band share a bucket and become candidates.
3. Candidates are verified on their full shingle sets, in tiles of bounded size. Each tile runs
   union-find and emits only each node's root, so pairs are never written out, even for big buckets.
4. The per-tile forests are merged into connected components.

Verification takes two passes. The first assigns each node to one or two tiles of its largest bucket
(`home`), which connects most of a cluster of any size at linear cost. The second completes the
result: in buckets that still span several components, nodes outside the heaviest component are
compared with all others. It is only expensive when many candidates are similar but not linked.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefsmith.llm import batches, shingles
from briefsmith.llm.columns import long_id, utf8
from briefsmith.llm.components import connected_components
from briefsmith.llm.groups import look_up, with_group_aggregates
from briefsmith.llm.storage import checkpoint_and_release
from briefsmith.runtime.scratch import checkpoint

# A node's minimum weight is the block size divided by this, which also bounds the nodes per block.
_MAX_BLOCK_NODES = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and settings for candidate generation and verification.

    With the default bands, the false negative rate is about 3 in a million at 80 percent similarity
    and 7 in a billion at 85 percent. A tile holds two blocks of about `block_shingles` each.
    """

    percent: int = 80
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5
    block_shingles: int = 1 << 20


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, merging edges in vectorised rounds."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and LSH buckets."""

    def hash_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.pieces(batch_iter, "content"):
            sets = shingles.shingle_sets(batch["content"], config.shingle_words)
            signatures = shingles.super_minhash(sets, config.n_bands * config.band_rows)
            buckets = shingles.band_keys(signatures, config.n_bands)
            doc_sets = (
                sets.values[start:end] for start, end in pairwise(sets.offsets.tolist())
            )
            bucket_offsets = config.n_bands * np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        hashlib.blake2b(x, digest_size=16).digest() for x in doc_sets
                    ],
                    "buckets": batches.to_list_array(
                        buckets.reshape(-1), bucket_offsets
                    ),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return texts.mapInArrow(hash_partition, schema)


def _get_bucket_members(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per node and shared bucket, with the bucket's size and smallest node."""
    nodes = (
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )
    weight = F.greatest("n_shingles", F.lit(config.block_shingles // _MAX_BLOCK_NODES))
    return with_group_aggregates(
        nodes.select(
            "node", weight.alias("weight"), F.explode("buckets").alias("bucket")
        ),
        "bucket",
        spread_by="node",
        aggregates=[F.count("*").alias("n_members"), F.min("node").alias("pivot")],
        then=lambda buckets: buckets.filter("n_members > 1"),
    ).drop("salt")


def _with_block_count(
    nodes: DataFrame, key: str, config: SimilarityConfig
) -> DataFrame:
    """Add `n_blocks`, the number of blocks needed for the nodes that share a `key` value."""
    n_blocks = F.least(F.ceil(F.sum("weight") / config.block_shingles), F.count("*"))
    return with_group_aggregates(nodes, key, "node", [n_blocks.alias("n_blocks")]).drop(
        "salt"
    )


def _block(key: str, seed: int = 0) -> Column:
    return F.xxhash64(key, F.pmod(F.xxhash64("node", F.lit(seed)), F.col("n_blocks")))


def _verify_links(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the nodes in each `tile` and link every `label` to its smallest connected label."""

    def find_roots(labels: np.ndarray, sets: shingles.Sets) -> np.ndarray:
        overlap = np.triu(shingles.intersection_sizes(sets), 1)
        union = np.add.outer(sets.sizes, sets.sizes) - overlap
        left, right = np.nonzero(
            (100 * overlap >= config.percent * union) & (overlap > 0)
        )
        uniques, codes = np.unique(labels, return_inverse=True)
        return np.stack(
            [uniques, uniques[union_find(len(uniques), codes[left], codes[right])]]
        )

    def verify_tiles(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_group(batch_iter, "tile", "content"):
            sets = shingles.shingle_sets(batch["content"], config.shingle_words)
            labels = batch["label"].to_numpy()
            tile_bounds = pairwise(batches.run_offsets(batch["tile"].to_numpy()))
            label, root = np.hstack(
                [find_roots(labels[a:b], sets.part(a, b)) for a, b in tile_bounds]
            )
            yield pa.record_batch(
                {"label": label[label != root], "root": root[label != root]}
            )

    tiles = (
        assignments.join(texts, "node")
        .select("tile", "label", "content")
        .repartition("tile")
    )
    return tiles.sortWithinPartitions("tile").mapInArrow(
        verify_tiles, "label bigint, root bigint"
    )


def _assign_primary_tiles(nodes: DataFrame) -> DataFrame:
    """Hash each node to up to two blocks of its `home` bucket so a large bucket's tiles overlap."""
    tiles = F.array_distinct(F.array(_block("home", 0), _block("home", 1)))
    return nodes.select(
        "node", F.col("node").alias("label"), F.explode(tiles).alias("tile")
    )


def _with_component_labels(
    nodes: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add each node's component as `label`, the component's weight, and a new `block`.

    Large components get dedicated blocks, which do not need to be compared with each other.
    """
    labelled = nodes.join(components, "node", "left").select(
        *("node", "weight", "home"),
        F.coalesce("component", "node").alias("label"),
        _block("home").alias("first_tile"),
    )
    weighted = with_group_aggregates(
        labelled, "label", "node", [F.sum("weight").alias("label_weight")]
    )
    is_large = 4 * F.col("label_weight") > config.block_shingles
    blocking_key = F.when(is_large, F.xxhash64("label", F.lit("label"))).otherwise(
        F.xxhash64("home")
    )
    keyed_nodes = checkpoint(weighted.withColumn("family", blocking_key))
    return _with_block_count(keyed_nodes, "family", config).select(
        "node", "label", "label_weight", "first_tile", _block("family").alias("block")
    )


def _remaining_tiles(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Build tiles covering all cross-component candidate pairs that have not been compared yet."""
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("first_tile") < F.max("first_tile")
    )
    largest_component = F.max(F.struct("label_weight", "label"))
    unresolved_members = with_group_aggregates(
        checkpoint(members.select("bucket", "node").join(labelled, "node")),
        "bucket",
        spread_by="node",
        aggregates=[is_unresolved.alias("is_open"), largest_component.alias("top")],
        then=lambda buckets: buckets.filter("is_open"),
    )
    is_outside_largest = (F.col("label") != F.col("top.label")).alias("is_stray")
    bucket_blocks = unresolved_members.groupBy(
        "bucket", "block", is_outside_largest
    ).agg(F.collect_list(F.struct("node", "label")).alias("nodes"))
    probe_blocks = bucket_blocks.filter("is_stray").select(
        "bucket", F.struct("block", "nodes").alias("stray")
    )
    tile = F.xxhash64(
        F.least("block", "stray.block"), F.greatest("block", "stray.block")
    )
    return (
        probe_blocks.join(bucket_blocks, "bucket")
        .filter("NOT is_stray OR block <= stray.block")
        .groupBy(tile.alias("tile"))
        .agg(F.flatten(F.collect_list(F.concat("nodes", "stray.nodes"))).alias("nodes"))
        .select("tile", F.inline(_deduplicate_array("nodes")))
    )


def _deduplicate_array(col_name: str) -> Column:
    """Deduplicate an array by sorting, since `array_distinct` takes quadratic time on structs."""

    def drop_adjacent_duplicates(items: Column) -> Column:
        return F.filter(
            items, lambda item, index: ~item.eqNullSafe(F.get(items, index - 1))
        )

    return F.transform(F.array(F.sort_array(col_name)), drop_adjacent_duplicates)[0]


def _find_components(
    signatures: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    members = checkpoint_and_release(_get_bucket_members(signatures, config))
    largest_bucket = F.min(F.struct(-F.col("n_members"), "pivot"))
    primary_buckets = members.groupBy("node").agg(
        F.max("weight").alias("weight"), largest_bucket["pivot"].alias("home")
    )
    nodes = checkpoint(_with_block_count(primary_buckets, "home", config))
    candidate_texts = texts.toDF("node", "content").join(nodes, "node", "left_semi")
    texts = checkpoint_and_release(candidate_texts.distinct())

    first_pass = connected_components(
        _verify_links(_assign_primary_tiles(nodes), texts, config)
    )
    tiles = _remaining_tiles(members, _with_component_labels(nodes, first_pass, config))
    second_pass = connected_components(_verify_links(tiles, texts, config))
    relabelled = look_up(
        first_pass,
        second_pass.toDF("component", "merged"),
        "component",
        spread_by="node",
    )
    return second_pass.union(
        relabelled.select("node", F.coalesce("merged", "component"))
    )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `config.percent`; shingles are compared by 64-bit hash. `component_id` is the smallest id in
    the document's connected component, and `kept` is true for the document with that id.

    Null, empty or blank texts have no shingles and are never linked. Rows with the same id each
    produce an output row but count as one document: a link from any of their texts applies to that
    id. Rows with a null id are never linked, have no component and are not kept. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(long_id(), utf8().alias("content"))
    signatures = checkpoint(_compute_signatures(texts, config))
    components = _find_components(signatures, texts, config)
    grouped = with_group_aggregates(
        signatures.drop("buckets"),
        "digest",
        spread_by="doc_id",
        aggregates=[F.min("doc_id").alias("node")],
        then=lambda nodes: nodes.join(components, "node", "left"),
    )
    is_unmatchable = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    component = F.when(is_unmatchable, F.col("doc_id")).otherwise(
        F.coalesce("component", "node")
    )
    is_canonical = F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share that id, keep the one whose text sorts last. Null ids are dropped.
    """
    canonical_ids = group_near_duplicates(docs, config).filter("kept").select("doc_id")
    canonical_docs = docs.select(long_id(), F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row.text").desc())
    )
    return (
        canonical_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
