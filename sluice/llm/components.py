"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    up = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = [F.struct(F.col(x).alias("a"), F.col("m").alias("b")) for x in ("a", "b")]
    return down.join(least, "a").select(F.inline(F.array(*moved))).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Links may repeat, point either way or join a node to itself (such a node is returned only if
    it has another link). Every step cuts lineage with a reliable checkpoint, and reads its links as
    few times as it can: each reading is a copy of their plan in the driver's memory. Hubs are safe:
    the minima combine before the shuffle, and only the join back meets a hub's links.
    """
    edges = edges.select("a", "b").filter("a != b").distinct().checkpoint()
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark, edges = now, _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
