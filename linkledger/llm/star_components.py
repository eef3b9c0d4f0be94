"""Connected components by alternating large-star and small-star steps.

Both steps replace edges by edges to smaller neighbours until every node hangs
directly on the smallest node of its component. Each is one aggregate and one
join, so no node's neighbours are gathered into one task, and the number of
rounds grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from linkledger.llm.storage import kept


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.filter("b > a").join(_smallest(both), "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest among them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = _smallest(down)
    moved = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs directly on a node that hangs on none."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return (roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .filter("up + down > 1 and up > 0").isEmpty())


def components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two columns of node ids, in any direction; loops, repeats and
    edges with a null end add nothing. Returns ``(node, component)`` with the
    smallest node id of each component; no edges give no rows.
    """
    a, b = edges.columns[:2]
    current = kept(edges.filter(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .distinct(), "edges")
    while not _settled(current):
        current = kept(_small_star(_large_star(current)), "stars")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
