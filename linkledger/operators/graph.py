"""Iterative graph operators written as repeated joins and aggregates.

Lineage is cut between rounds by results written under
``spark.checkpoint.dir``, so a lost executor only costs the work since then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.config import ensure_checkpoint_dir, scratch_path


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, as (src, dst), without repeats."""
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    back = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"))
    return fwd.unionByName(back).distinct()


def _written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. Unlike a checkpoint,
    a table has a measured size; estimates carried from round to round would
    multiply without bound."""
    path = scratch_path(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def component_labels(edges: DataFrame) -> DataFrame:
    """Connected components: (node, label), label being the smallest node of
    the component. ``edges`` holds (src, dst) in both directions.

    Each round every node takes the smallest label among its neighbours, then
    the label of the node that its own label names. That second step doubles
    the distance a label travels, so long chains need few rounds; the loop ends
    when no label changes.
    """
    edges = _written(edges)
    current = _written(edges.groupBy(F.col("src").alias("node"))
                       .agg(F.least(F.min("dst"), F.col("src")).alias("label")))
    while True:
        offers = (edges.join(current.withColumnRenamed("node", "src"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        moved = current.join(offers, "node").select(
            "node", F.least("label", "offer").alias("label"), F.col("label").alias("before"))
        named = moved.select(F.col("node").alias("label"), F.col("label").alias("further"))
        current = _written(moved.join(named, "label").select(
            "node", F.least("label", "further").alias("label"), "before"))
        done = current.where(F.col("label") != F.col("before")).isEmpty()
        current = current.drop("before")
        if done:
            return current


def pagerank_bipartite(links: DataFrame, damping: float = 0.85, tol: float = 1e-8,
                       sweeps_per_job: int = 5) -> DataFrame:
    """PageRank of an undirected bipartite graph given as distinct (left,
    right) links; returns (side, node, rank) with side 'left' or 'right'.

    rank(v) = (1 - damping) / N + damping * sum over neighbours u of
    rank(u) / degree(u), reached by block Gauss-Seidel: each sweep updates the
    right side from the left ranks, then the left side from the fresh right
    ranks, which shrinks the error by ``damping`` squared. Sweeps go on until
    no rank moves by more than its ``tol``-th part, whatever the graph's size.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    parts = spark.sparkContext.defaultParallelism
    links = links.select("left", "right").repartition(parts, "left").checkpoint()
    left_deg = links.groupBy("left").agg(F.count(F.lit(1)).cast("double").alias("ld"))
    right_deg = links.groupBy("right").agg(F.count(F.lit(1)).cast("double").alias("rd"))
    weighted = (links.join(left_deg, "left").join(right_deg, "right")
                .repartition(parts, "left").checkpoint())
    n = left_deg.count() + right_deg.count()
    if n == 0:
        return spark.createDataFrame([], "side string, node string, rank double")
    edges_n = links.count()
    teleport = (1.0 - damping) / n
    # Start from the teleport share plus the degree share (the exact answer
    # when there is no teleport), which is close to the fixed point.
    left = left_deg.select("left", (F.lit(teleport) + damping * F.col("ld")
                                    / F.lit(2.0 * edges_n)).alias("rank")).checkpoint()
    while True:
        new_left = left
        for _ in range(sweeps_per_job):
            new_right = (weighted.join(new_left, "left")
                         .groupBy("right").agg(F.sum(F.col("rank") / F.col("ld")).alias("s"))
                         .select("right", (F.lit(teleport) + damping * F.col("s")).alias("rank")))
            new_left = (weighted.join(new_right, "right")
                        .groupBy("left").agg(F.sum(F.col("rank") / F.col("rd")).alias("s"))
                        .select("left", (F.lit(teleport) + damping * F.col("s")).alias("rank")))
        new_left = new_left.checkpoint()
        moved = (new_left.join(left.withColumnRenamed("rank", "old"), "left")
                 .agg(F.max(F.abs(F.col("rank") / F.col("old") - 1))).first()[0])
        left = new_left
        if moved <= tol:
            break
    right = (weighted.join(left, "left").groupBy("right")
             .agg(F.sum(F.col("rank") / F.col("ld")).alias("s"))
             .select("right", (F.lit(teleport) + damping * F.col("s")).alias("rank")))
    return (left.select(F.lit("left").alias("side"), F.col("left").alias("node"), "rank")
            .unionByName(right.select(F.lit("right").alias("side"),
                                      F.col("right").alias("node"), "rank")))
