"""Connected components of very large graphs by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.session import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's neighbours (larger or smaller ones) to its smallest neighbour."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type. Returns ``node`` and
    ``component``; the smallest node of a component has no row of its own, nor has a node
    without edges. Work per step grows with the edges, and a node with very many
    neighbours is pre-aggregated before any shuffle; the steps grow with the logarithm of
    the longest chain.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(ordered.where("a != b").distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        current = stored(_star(_star(current, large=True), large=False), "edges")
