"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node.

    ``edges`` has long columns ``a`` and ``b``; the result has one row
    (``node``, ``root``) for every node that occurs in an edge. Each step links
    the larger neighbours of a node to its smallest neighbour, then the smaller
    ones, until every node points at its root; the number of steps grows with
    the logarithm of the longest path. A node's edges meet only in partial
    minima and joins, never in one list.
    """
    edges = materialise(_pairs(edges.where("a <> b")), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _pairs(larger)
        # Edges now point from a larger node to a smaller one.
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        linked = larger.join(lowest, "a")
        smaller = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").unionByName(
            lowest.select("a", F.col("m").alias("b")))
        following = materialise(_pairs(smaller), "components")
        # Finished once no node is both a child and a parent and every child has one parent.
        state = following.select(F.col("a").alias("node"), F.lit(1).alias("child")).unionByName(
            following.select(F.col("b").alias("node"), F.lit(0).alias("child")).distinct())
        pending = state.groupBy("node").agg(F.sum("child").alias("parents"), F.count("*").alias("rows")).where(
            "parents > 1 or (parents = 1 and rows > 1)")
        edges = following
        if pending.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct edges, the larger node first."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
