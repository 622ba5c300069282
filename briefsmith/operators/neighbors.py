"""The nearest passages of a whole table of questions, by squared Euclidean distance.

The exact search measures both sides and takes one of three routes, which give the same rows:

- A small index is broadcast, and the questions are answered where they lie.
- A few questions are broadcast, and the index is scanned where it lies.
- Otherwise both sides meet in k-means regions. A question first visits its nearest region, which
  bounds its distances, and then only those regions and cells that could hold something nearer.

Distances are computed on matrices inside tasks, which emit no more than `k` rows per question.
Unless the index is broadcast, only keys and vectors move until the winners are known.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from briefsmith.operators import cells, sketches, vectors
from briefsmith.operators.regions import TILE_ROWS, RegionIndex, Tiles
from briefsmith.operators.sampling import sample_rows
from briefsmith.runtime.bounded import MAX_ROWS, is_small, look_up
from briefsmith.runtime.scratch import checkpoint, create_scratch_folder

logger = logging.getLogger(__name__)

TOP_K = 3
RECALL = 0.97

_MOST_QUESTIONS_BROADCAST = 20_000
_RECALL_QUESTIONS = 1000
_REACHES = (0.125, 0.25, 0.35, 0.5, 1.0)
_PROBE = ("query", "vector", "regions", "hits", "bound")


def _prepare_entries(
    entries: pa.Table, key: Sequence[str], k: int
) -> tuple[pa.Table, np.ndarray]:
    """Split off the vectors in the last column, in key order and without useless copies."""
    entries = entries.sort_by([(name, "ascending") for name in key])
    points = vectors.to_matrix(entries.columns[-1])
    kept = vectors.first_copies(points, k)
    return entries.select(entries.column_names[:-1]).take(kept), points[kept]


def _find_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    return vectors.nearest_rows_deduplicated(queries, points, k, sketches.nearest_rows)


def _hits(
    details: pa.Table, found: np.ndarray, distances: np.ndarray
) -> pa.StructArray:
    table = details.take(found.ravel()).add_column(
        0, "distance", pa.array(distances.ravel())
    )
    columns = [column.combine_chunks() for column in table.columns]
    return pa.StructArray.from_arrays(columns, table.column_names)


def _filter_hits_by_bound(
    bounds: np.ndarray,
    ids: np.ndarray,
    details: pa.Table,
    found: np.ndarray,
    distances: np.ndarray,
) -> dict:
    is_good = distances <= bounds[:, None]
    hits = _hits(details, found[is_good], distances[is_good])
    return {"query": np.repeat(ids, is_good.sum(axis=1)), "hit": hits}


def _hit_type(entries: DataFrame) -> StructType:
    hit = StructType().add("distance", "double")
    for column in entries.schema[:-1]:
        hit.add(column.name, column.dataType)
    return hit


def _hit_schema(entries: DataFrame) -> StructType:
    return StructType().add("query", "long").add("hit", _hit_type(entries))


def _empty_region_array() -> Column:
    return F.array().cast("array<int>")


def _to_hit_structs(best: DataFrame) -> DataFrame:
    return best.select("query", F.struct(*best.columns[1:]).alias("hit"))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Each query's `k` best hits. The limit on the rank applies ahead of the shuffle too."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy("hit"))
    return (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query", "hit.*")
    )


def _scan(
    entries: DataFrame, key: Sequence[str], k: int, queries: pa.Table
) -> DataFrame:
    """The hits of a bounded table of queries in each batch of entries."""
    shared = entries.sparkSession.sparkContext.broadcast(
        (queries["query"].to_numpy(), vectors.to_matrix(queries["embedding"]))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = shared.value
        best = np.full((len(ids), k), np.inf)
        for batch in batches:
            details, points = _prepare_entries(pa.Table.from_batches([batch]), key, k)
            found, distances = _find_nearest(matrix, points, k)
            best = np.sort(np.hstack([best, distances]), axis=1)[:, :k]
            yield pa.record_batch(
                _filter_hits_by_bound(best[:, -1], ids, details, found, distances)
            )

    return entries.filter(F.lit(len(queries) > 0)).mapInArrow(
        scan, _hit_schema(entries)
    )


def _local_top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    """What `_top` does, inside a task, for a table of `_row`, `distance` and the key."""
    order = [(name, "ascending") for name in hits.column_names]
    hits = hits.sort_by(order, null_placement="at_start")
    row = hits["_row"].to_numpy()
    return hits.filter(np.arange(len(row)) - np.searchsorted(row, row) < k)


def _search_query_batch(
    lane: pa.Table, tiles: Tiles, key: list[str], k: int, pairs_compared: Accumulator
) -> pa.Table:
    """The lane with its `hits` and `bound` improved by each block in turn.

    Only the best `k` hits are held at any time, and equal vectors are searched for once.
    """

    def numbered(rows: np.ndarray | pa.Array, hits: pa.StructArray) -> pa.Table:
        return pa.table([rows, *hits.flatten()], ["_row", "distance", *key])

    coded = pc.dictionary_encode(lane["vector"].combine_chunks())
    queries = vectors.to_matrix(coded.dictionary)
    copy_of = coded.indices.to_numpy()
    firsts = np.unique(copy_of, return_index=True)[1]
    distinct = lane.drop_columns("vector").take(firsts)
    bounds = distinct["bound"].to_numpy().copy()
    so_far = distinct["hits"].combine_chunks()
    best = numbered(so_far.value_parent_indices(), so_far.flatten())
    for rows, entries in tiles:
        rows = np.flatnonzero(np.isin(firsts, rows))
        if len(rows) == 0:
            continue
        points = vectors.to_matrix(entries["vector"])
        cell = np.unique(entries["cell"].to_numpy(), return_inverse=True)[1]
        found = cells.search(queries[rows], bounds[rows], points, cell, k)
        pairs_compared.add(found.n_pairs)
        new = numbered(
            rows[found.query], _hits(entries.select(key), found.point, found.distance)
        )
        best = _local_top_k_hits(pa.concat_tables([best, new.cast(best.schema)]), k)
        n_hits = np.bincount(best["_row"].to_numpy(), minlength=len(queries))
        bounds[n_hits == k] = best["distance"].to_numpy()[
            n_hits.cumsum()[n_hits == k] - 1
        ]

    n_hits = np.bincount(best["_row"].to_numpy(), minlength=len(queries))
    flat = _hits(best.select(key), np.arange(len(best)), best["distance"].to_numpy())
    hits = vectors.to_list_array(flat, n_hits).take(copy_of)
    regions = distinct["regions"].take(copy_of)
    columns = [lane["query"], lane["vector"], regions, hits, bounds[copy_of]]
    return pa.table(columns, list(_PROBE))


class _NeighborSearch(NamedTuple):
    """Questions as `asked` and as `stored`, their `lanes` if they are many, and their hits."""

    asked: DataFrame
    id_column: str
    stored: DataFrame
    lanes: DataFrame | None
    best: DataFrame

    def is_for(self, questions: DataFrame, id_column: str) -> bool:
        # Two reads of a folder have the same plan even if its files changed between them.
        return (
            id_column == self.id_column
            and questions.schema == self.asked.schema
            and questions.sameSemantics(self.asked)
            and set(questions.inputFiles()) == set(self.asked.inputFiles())
        )


class PassageIndex:
    """Passages with an `embedding`, prepared once for any number of searches.

    A search replaces the questions' `embedding` by `neighbors`: an array, nearest first, of structs
    with the `distance` and every other column of the passage. Ties go to the smaller unique `key`,
    and a question without an embedding gets an empty array.

    With a `cells_path`, the regions and cells that large searches need are kept for later runs.
    `pairs_compared` counts the distances that those searches compute.
    """

    def __init__(
        self,
        passages: DataFrame,
        key: Sequence[str] = ("passage_id",),
        k: int = TOP_K,
        max_broadcast_rows: int = MAX_ROWS,
        tile_rows: int = TILE_ROWS,
        cells_path: str | None = None,
    ):
        others = [
            column for column in passages.columns if column not in (*key, "embedding")
        ]
        self.passages = passages.select(*key, *others, "embedding")
        self.key = list(key)
        self.k = k
        self.cells_path = cells_path
        self.max_broadcast_rows = max_broadcast_rows
        self.tile_rows = tile_rows
        self.pairs_compared = passages.sparkSession.sparkContext.accumulator(0)
        self.measured_recall: float | None = None
        self._vectors = self._unplaced = passages.select(*key, "embedding")
        self._parts: list[RegionIndex] = []
        self._last_search: _NeighborSearch | None = None
        self._extension: tuple[_NeighborSearch, DataFrame] | None = None

    def extended(self, passages: DataFrame) -> "PassageIndex":
        """An index that also has these passages. Vectors already stored in regions stay there.

        If it gets the same questions that this large index got last, it takes over their hits and
        compares them with the added passages alone.
        """
        whole = PassageIndex(
            self.passages.unionByName(passages),
            self.key,
            self.k,
            max_broadcast_rows=self.max_broadcast_rows,
            tile_rows=self.tile_rows,
            cells_path=self.cells_path,
        )
        added = passages.select(*self.key, "embedding")
        whole._unplaced = (
            added if self._unplaced is None else self._unplaced.union(added)
        )
        whole._parts = list(self._parts)
        if self._last_search:
            whole.is_broadcast, whole._extension = False, (self._last_search, added)
        return whole

    def search(self, questions: DataFrame, id_column: str = "question_id") -> DataFrame:
        """Find each question's exact nearest passages. `id_column` is a unique integer."""
        if self.is_broadcast:
            return questions.withColumn("neighbors", self._broadcast_search).drop(
                "embedding"
            )
        if self._extension and self._extension[0].is_for(questions, id_column):
            found = self._search_added(*self._extension)
        else:
            found = self._search_all(questions, id_column)
        self._last_search = found
        return self._attach(found.stored, id_column, found.best)

    def search_approximately(
        self,
        questions: DataFrame,
        id_column: str = "question_id",
        recall: float = RECALL,
    ) -> DataFrame:
        """Find at least about a share of `recall` of the nearest passages, in far fewer regions.

        Each question decides by its own distances where to look. How far it reaches is raised
        until some of them have that recall against an exact search, which is logged and left in
        `measured_recall`.
        """
        if self.passages.isEmpty():
            return self.search(questions, id_column)
        questions = checkpoint(questions)
        queries = self._queries(questions, id_column)
        sample = sample_rows(
            queries, ["query"], _RECALL_QUESTIONS, queries.count()
        ).toArrow()
        exact = (
            self._scan_for(sample)
            .groupBy("query")
            .agg(F.max("distance").alias("limit"))
        )
        limits = F.broadcast(checkpoint(exact))
        started = self._probe_nearest(queries)
        tried = started.join(limits, "query", "left_semi")
        tried = checkpoint(self._regions.in_lanes(tried, len(sample)))
        is_true = (F.col("distance") <= F.col("limit")).cast("int")
        for reach in _REACHES:
            found = self._probe_further(tried, reach).join(limits, "query")
            self.measured_recall = found.agg(F.avg(is_true)).first()[0]
            if self.measured_recall is None or self.measured_recall >= recall:
                break
        logger.info(
            "The search reaches %.2f, for a recall of %s", reach, self.measured_recall
        )
        return self._attach(
            questions, id_column, checkpoint(self._probe_further(started, reach))
        )

    @cached_property
    def is_broadcast(self) -> bool:
        """Whether questions are searched for where they lie. If not, a search deals them out."""
        return is_small(self.passages, self.max_broadcast_rows)

    def _place(self) -> None:
        """Store the vectors that are in none of the `_parts` yet as a last one."""
        if self._unplaced is not None and not (
            self._parts and self._unplaced.isEmpty()
        ):
            path = self.cells_path or create_scratch_folder(
                self.passages.sparkSession, "cells"
            )
            self._parts.append(
                RegionIndex(self._unplaced, self.key, self.k, path, self.tile_rows)
            )
        self._unplaced = None

    @cached_property
    def _regions(self) -> RegionIndex:
        """The first of the `_parts`, which hold every vector from now on. Searches start in it."""
        self._place()
        return self._parts[0]

    def _no_hits(self) -> Column:
        return F.array().cast(ArrayType(_hit_type(self._vectors)))

    def _no_neighbors(self) -> Column:
        return F.array().cast(ArrayType(_hit_type(self.passages)))

    @cached_property
    def _broadcast_search(self) -> Column:
        entries, k = self.passages.toArrow(), self.k
        if len(entries) == 0:
            return self._no_neighbors()
        shared = self.passages.sparkSession.sparkContext.broadcast(
            _prepare_entries(entries, self.key, k)
        )

        @F.arrow_udf(ArrayType(_hit_type(self.passages)))
        def nearest(embeddings: pa.Array) -> pa.Array:
            details, points = shared.value
            queries = vectors.to_matrix(embeddings.drop_null())
            found, distances = _find_nearest(queries, points, k)
            n_hits = (
                embeddings.is_valid().to_numpy(zero_copy_only=False) * found.shape[1]
            )
            return vectors.to_list_array(_hits(details, found, distances), n_hits)

        # The mark keeps the optimizer from running the search again for a filter on its result.
        return nearest.asNondeterministic()("embedding")

    @staticmethod
    def _queries(questions: DataFrame, id_column: str) -> DataFrame:
        embedded = questions.filter(F.col("embedding").isNotNull())
        return embedded.select(
            F.col(id_column).cast("bigint").alias("query"), "embedding"
        )

    def _search_all(self, questions: DataFrame, id_column: str) -> _NeighborSearch:
        stored = checkpoint(questions)
        queries = self._queries(stored, id_column)
        if is_small(queries, min(self.max_broadcast_rows, _MOST_QUESTIONS_BROADCAST)):
            lanes = None
            best = self._scan_for(queries.toArrow())
        else:
            lanes = self._probe_nearest(queries)
            best = self._probe_further(lanes, reach=1.0)
        return _NeighborSearch(questions, id_column, stored, lanes, checkpoint(best))

    def _search_added(
        self, earlier: _NeighborSearch, added: DataFrame
    ) -> _NeighborSearch:
        """The nearest of all passages are among the `earlier` hits and the nearest `added` ones."""
        if earlier.lanes is None:
            few = self._queries(earlier.stored, earlier.id_column).toArrow()
            hits = _scan(added, self.key, self.k, few)
        elif added.isEmpty():
            return earlier
        else:
            # The lanes keep their bounds, which hold for the added passages too.
            probes = earlier.lanes.withColumns(
                {"regions": _empty_region_array(), "hits": self._no_hits()}
            )
            self._place()
            found = self._visit(self._parts[-1], probes, ["query", "hits"], reach=1.0)
            hits = found.select("query", F.explode("hits").alias("hit"))
        return earlier._replace(
            best=checkpoint(
                _top_k_hits(hits.union(_to_hit_structs(earlier.best)), self.k)
            )
        )

    def _scan_for(self, few: pa.Table) -> DataFrame:
        return _top_k_hits(_scan(self._vectors, self.key, self.k, few), self.k)

    def _attach(
        self, questions: DataFrame, id_column: str, best: DataFrame
    ) -> DataFrame:
        """Fetch the other columns for the winners alone, of which one may be very popular."""
        details = self.passages.drop("embedding")
        if details.columns != self.key:
            winners = best.groupBy(*self.key).agg(F.count("*").alias("_wins"))
            best = look_up(
                best, details.join(winners, self.key), self.key, weight="_wins"
            )
        neighbors = F.sort_array(F.collect_list(F.struct("distance", *details.columns)))
        found = best.groupBy(F.col("query").alias(id_column)).agg(
            neighbors.alias("neighbors")
        )
        joined = questions.drop("embedding").join(found, id_column, "left")
        return joined.withColumn(
            "neighbors", F.coalesce("neighbors", self._no_neighbors())
        )

    def _probe(
        self, part: RegionIndex, probes: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Some `columns` of the probes, after a look into each one's `regions` of a `part`."""
        key = self.key
        k = self.k
        pairs_compared = self.pairs_compared

        def search(lane: pa.Table, tiles: Tiles) -> Iterator[pa.Table]:
            yield _search_query_batch(lane, tiles, key, k, pairs_compared).select(
                columns
            )

        return part.map_lanes(
            probes, search, probes.select(*columns).schema.toNullable()
        )

    def _probe_nearest(self, queries: DataFrame) -> DataFrame:
        """Each query with its nearest `regions`, its `hits` there and the `bound` that they set."""
        lanes = self._regions.in_lanes(
            self._regions.nearest_regions(queries), queries.count()
        )
        probes = lanes.withColumns({"hits": self._no_hits(), "bound": F.lit(math.inf)})
        return checkpoint(self._probe(self._regions, probes, _PROBE))

    def _visit(
        self, part: RegionIndex, probes: DataFrame, columns: Sequence[str], reach: float
    ) -> DataFrame:
        further = part.regions_within(F.col("bound"), F.col("regions"), reach)
        return self._probe(part, probes.withColumn("regions", further), columns)

    def _probe_further(self, started: DataFrame, reach: float) -> DataFrame:
        *earlier, last = self._parts
        for part in earlier:
            visited = self._visit(part, started, _PROBE, reach)
            started = checkpoint(visited.withColumn("regions", _empty_region_array()))
        found = self._visit(last, started, ["query", "hits"], reach)
        return found.select("query", F.inline("hits"))


def explode_ranked_neighbors(found: DataFrame) -> DataFrame:
    """One row per question and neighbor, with `rank` from 1 and the neighbor's own columns."""
    kept = [column for column in found.columns if column != "neighbors"]
    hits = found.select(*kept, F.posexplode("neighbors").alias("_place", "_hit"))
    return hits.select(*kept, (F.col("_place") + 1).alias("rank"), "_hit.*")
