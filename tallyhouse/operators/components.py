"""Connected components using the large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014).

The edge count never grows, and in practice the number of iterations is logarithmic in the graph diameter. Each step
is an aggregation and a skew-aware lookup join, so a large component is never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import ScratchDir, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its ``root``, the smallest node in its component.

    Roots are omitted from the result, including nodes with no edge to another node.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with ScratchDir(edges.sparkSession) as scratch:
        directed_edges = scratch.save(directed_edges.filter("node != root").distinct())
        while not _is_star_forest(directed_edges):
            directed_edges = scratch.save(_large_star(directed_edges))
            directed_edges = scratch.save(_small_star(directed_edges))
        return materialize(directed_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors.

    Edges are directed from the larger node to the smaller.
    """
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("end"), "root")
    min_nodes = endpoints.groupBy("end").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(edges, min_nodes, ["root"]).select(
        "node", F.col("smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_nodes, ["node"])
        .select(node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").isEmpty()
