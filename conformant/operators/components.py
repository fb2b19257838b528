"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.sources.sinks import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest node around it."""
    around = edges.union(edges.select("low", "high").toDF("high", "low")).toDF("node", "other")
    least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return around.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node that it can reach.

    Large-star and small-star steps alternate until the edges no longer change; then every node hangs
    on its component's smallest node. Each step aggregates before it shuffles and joins on the node, so a
    node with very many neighbours is split by adaptive execution.

    Args:
        edges: Two columns of one type, numbers or texts. Loops, repeats and edges with a null end don't matter.

    Returns:
        ``node`` and ``component`` for every node with an edge to another.
    """
    a, b = edges.columns
    edges = stored(edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        if (new := _state(edges)) == state:
            break
        state = new
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
