"""Connected components for graphs of any size, using only DataFrame operations.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n
iterations. Each is checkpointed to shared storage, so losing an executor costs only one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefsmith.llm.groups import with_group_aggregates
from briefsmith.llm.storage import stored


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high_to_low = F.struct(F.col("high").alias("node"), F.col("low").alias("neighbor"))
    low_to_high = F.struct(F.col("low").alias("node"), F.col("high").alias("neighbor"))
    return edges.select(F.inline(F.array(high_to_low, low_to_high)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_node = F.least(F.min("neighbor"), "node").alias("low")
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbor", [min_node]
    )
    return edges_with_min.filter("neighbor > node").select(
        F.col("neighbor").alias("high"), "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, "high", "low", [F.min("low").alias("least")]
    )
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(source.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.min("neighbor").alias("least"), F.count("*").alias("degree")
    )
    return degrees.filter("least < node AND degree > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component`, its smallest reachable node, for a two-column edge list.

    Nodes can be of any orderable type. Isolated nodes and the smallest node of each component are
    omitted. Edge direction, duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    high = F.greatest(*edges.columns)
    low = F.least(*edges.columns)
    normalized = edges.select(high.alias("high"), low.alias("low"))
    edges = stored(normalized.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges).distinct()).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
