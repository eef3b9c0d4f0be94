"""Exact k-means over integer vectors, with a pivot table to skip distances.

The distances of every vector to a few fixed pivots are stored once. By the
triangle inequality, the difference between a vector's and a centroid's distance
to a pivot is a lower bound of the distance between the two. In each round only
the centroids whose bound doesn't rule them out are compared, in whole numbers,
so the result is exact and the same on every run. Between tasks move only the
sums of the clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from linkledger.llm.storage import kept
from linkledger.sources.tables import read_table

LARGEST = 2**27           # components below this keep squared distances within a long
SLACK = 1 - 1e-9          # rounding of square roots must not rule a centroid out
STORED = "vec_id long, vector array<int>, to_pivots array<double>"


def _matrix(column: pa.Array, rows: int, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(dtype)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every one of a few others."""
    return np.sqrt(np.stack([((points - o) ** 2).sum(1) for o in others], 1).astype(np.float64))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those before it."""
    chosen, gap = [0], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each point's nearest centroid (ties: the smallest), the squared
    distance, and how many distances had to be computed."""
    bound = np.zeros((len(points), len(centroids)))
    for own, other in zip(to_pivots.T, _distances(centroids, pivots).T):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    bound = (bound * SLACK) ** 2
    first = bound.argmin(1)
    cluster, best, computed = first.copy(), ((points - centroids[first]) ** 2).sum(1), len(points)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, c] <= best) & (first != c))
        computed += len(rows)
        distance = ((points[rows] - centroid) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = c, distance[better]
    return cluster, best, computed


def _assigned(centroids: np.ndarray, pivots: np.ndarray, batch: pa.RecordBatch):
    points = _matrix(batch.column("vector"), batch.num_rows, np.int64)
    to_pivots = _matrix(batch.column("to_pivots"), batch.num_rows, np.float64)
    return points, *nearest_centroids(points, to_pivots, centroids, pivots)[:2]


def _pivot_table(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"), batch.num_rows, np.int64)
                to_pivots = pa.FixedSizeListArray.from_arrays(
                    pa.array(_distances(points, pivots).ravel()), len(pivots))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"),
                     to_pivots.cast(pa.list_(pa.float64()))], ["vec_id", "vector", "to_pivots"])
    return run


def _cluster_sums(centroids: np.ndarray, pivots: np.ndarray):
    """One row per cluster and task: how many vectors it got, and their sum."""
    def run(batches: Iterator[pa.RecordBatch]):
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if batch.num_rows:
                points, cluster, _ = _assigned(centroids, pivots, batch)
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, points)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(count[used]),
             pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])
    return run


def _memberships(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = _assigned(centroids, pivots, batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                    scale: int = 256, seed: int = 2, pivots: int = 8, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Group vectors around ``clusters`` centroids in ``rounds`` rounds.

    Components are multiplied by ``scale`` and rounded down, and all later
    arithmetic is in whole numbers. The first centroids are the vectors whose ids
    hash smallest together with ``seed``; fewer vectors than ``clusters`` give
    fewer centroids. A centroid becomes the rounded-down mean of its vectors, and
    stays where it is when it has none.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, a digest of the cluster's centroid. Vectors of another
    length, and those holding null, non-finite or immensely large components
    (2**27 and more after scaling), are left out. Repeated rows and rows without
    an id count each; no usable vector gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    fits = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) * scale < LARGEST), F.lit(False)))
    whole = kept(vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                                F.col(vector_col).cast("array<double>").alias("v"))
                 .filter(F.size("v") == dimensions).filter(fits)
                 .select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("int"))
                         .alias("vector")), "vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = whole.orderBy(by_hash.asc_nulls_last(), "vector").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([r.vector for r in starts], np.int64)
    fixed = spread_out(centroids, pivots)
    table = kept(whole.mapInArrow(_pivot_table(fixed), STORED), "pivot-table")
    sums = [F.sum(F.get("total", F.lit(i))).alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds):
        found = table.mapInArrow(_cluster_sums(centroids, fixed), "cluster int, n long, total array<long>")
        centroids = centroids.copy()
        for cluster, n, *total in found.groupBy("cluster").agg(F.sum("n"), *sums).collect():
            centroids[cluster] = np.array(total, np.int64) // n
    members = kept(table.mapInArrow(_memberships(centroids, fixed),
                                    "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = spark.createDataFrame(
        [(c, total, sum(inertia.values()),
          hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster, so its size is bounded by the number of clusters.
    return members.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_report(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the whole ``embeddings`` table."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
