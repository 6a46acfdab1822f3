"""Connected components of a graph given as an edge table.

Alternates "large star" and "small star" steps until every vertex points at the
smallest vertex of its component. Each step is two aggregations and a join, and the
number of steps grows with the logarithm of the graph, not with the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    pairs = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    return edges.select(F.inline(pairs))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a vertex is linked to the vertex's smallest neighbour."""
    links = _both_ways(edges)
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
    return (
        links.join(least, "u")
        .where("v > u")
        .select(F.col("root").alias("a"), F.col("v").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """A vertex and its smaller neighbours are linked to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("root"))
    moved = edges.join(least, "b").where("a <> root").select(F.col("root").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(least.select(F.col("root").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges(a, b)`` that isn't the
    smallest of its component; ``component`` is that smallest vertex.

    Edges may repeat and point either way; loops and edges with a null end are ignored.
    An empty table gives an empty result. Each pass is checkpointed, so a lost executor
    costs one pass."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("b").alias("vertex"), F.col("a").alias("component"))
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
