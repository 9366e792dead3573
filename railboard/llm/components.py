"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from railboard.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest id around each node.

    ``larger`` moves the neighbours with larger ids and looks at all
    neighbours; otherwise a node and its smaller neighbours move, which
    together halves the distance to the smallest id of the component.
    """
    if larger:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = near.join(lowest, "a")
    moved = joined.filter("b > a") if larger else joined
    moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, the component being its smallest node.

    Alternates two star steps until the edges stop changing, about log(n)
    times for a long chain. A node with very many neighbours is aggregated
    before the shuffle, and its edges meet in a join that Spark can split.
    Edges that hold a null or join a node to itself are ignored, so a node
    with no other edge is absent from the result.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b").distinct()
    before = None
    while True:
        edges = materialize(_stars(_stars(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
