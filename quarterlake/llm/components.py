"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest node among u and all its neighbours."""
    lowest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges(u, v)``; a component is its smallest node.

    Alternates two steps until nothing changes: link a node's larger
    neighbours, then its smaller ones, to the smallest node next to it. Rounds
    grow with the logarithm of the longest path, and no node's neighbours are
    gathered in one row.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_lowest(both).where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.distinct()
        small = _with_lowest(down)
        edges = stored(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                       .union(small.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    nodes = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return nodes.union(roots)
