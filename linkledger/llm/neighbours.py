"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on the axes of random rotations; each axis keeps its
projections sorted. A query opens a window around its own projection on every
axis and widens all windows step by step. Only vectors that fall into enough
windows are compared exactly. A query first searches the block of vectors that
it belongs to; its best there tell how wide its windows in other blocks must be.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from linkledger.llm.storage import kept
from linkledger.sources.tables import read_table

LINES = 128               # least number of axes; whole rotations are taken
WIDTH = 1.5               # half window at distance 1: holds 87% of vectors that near
COLLISIONS = 0.844        # share of the windows that a candidate must fall into
RADII = (0.3, 0.7, 0.95, 1.1, 1.2, 1.3, 2.0)
BLOCK, QUERY_BLOCK = 16384, 1024
BATCH = 32                # queries that share a pass over the axes
FOUND = "query_id long, vec_id long, score double"


def axes(size: int) -> np.ndarray:
    """Random rotations side by side, scaled so that the projections of two
    vectors differ by their distance on average. Axes of one rotation tell
    distances apart better than as many independent lines."""
    random = np.random.default_rng(3)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-LINES // size))]
    return np.concatenate(turns, 1) * np.sqrt(size)


class SortedLines:
    """Projections of a block of vectors, sorted on every axis."""

    def __init__(self, at: np.ndarray):
        order = np.argsort(at, axis=0)
        self.values = np.take_along_axis(at, order, 0).T.copy()
        self.place = np.empty(self.values.shape, np.uint16)
        np.put_along_axis(self.place, order.T, np.arange(len(at), dtype=np.uint16)[None], 1)

    def candidates(self, at: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which vectors fall into enough of each query's windows."""
        hits = np.zeros((len(at), self.place.shape[1]), np.uint16)
        for values, place, middle in zip(self.values, self.place, at.T):
            low = values.searchsorted(middle - WIDTH * radius)
            size = values.searchsorted(middle + WIDTH * radius, "right") - low
            # Places below the window wrap around to large numbers.
            hits += place - low.astype(np.uint16)[:, None] < size.astype(np.uint16)[:, None]
        return hits >= COLLISIONS * len(self.values)


def _search(k: int):
    """The ``k`` nearest of a block's vectors for each query that came to it."""
    def run(group: pa.Table) -> pa.Table:
        ids, asks, held = (group.column(c).to_numpy() for c in ("id", "ask", "held"))
        vectors = group.column("v").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        length = np.sqrt((vectors * vectors).sum(1))
        data, queries = np.flatnonzero(held), np.flatnonzero(asks)
        out = []
        if len(data) and len(queries):
            at = (vectors / length[:, None]) @ axes(vectors.shape[1])
            lines = SortedLines(at[data])
            bound = group.column("bound").to_numpy()
        for first in range(0, len(queries) if len(data) else 0, BATCH):
            batch = queries[first:first + BATCH]
            scores = np.full((len(batch), len(data)), np.nan)
            known = np.sqrt(np.maximum(2 - 2 * bound[batch], RADII[0] ** 2))
            left = np.arange(len(batch))
            for step in RADII:
                radius = np.where(np.isnan(known[left]), step, known[left])
                near = lines.candidates(at[batch[left]], radius)
                if step == RADII[-1]:
                    near[:] = True
                near &= np.isnan(scores[left]) & (ids[data] != ids[batch[left]][:, None])
                for i, new in zip(left, near):
                    rows, q = data[new], batch[i]
                    scores[i, new] = (vectors[rows] * vectors[q]).sum(1) / (length[rows] * length[q])
                enough = (scores[left] >= 1 - radius[:, None] ** 2 / 2).sum(1) >= k
                left = left[~enough & np.isnan(known[left])]
                if not len(left):
                    break
            for q, row in zip(batch, scores):
                found = np.flatnonzero(~np.isnan(row))
                best = found[np.lexsort([ids[data[found]], -row[found]])[:k]]
                out += [(ids[q], ids[data[b]], row[b]) for b in best]
        columns = list(zip(*out)) if out else [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine for every row where ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest
    first and ties to the smaller id. A query's own row is no neighbour, and
    repeated rows count once. Rows without an id, and vectors that are null,
    empty, zero or hold null or non-finite components, take no part; vectors of
    different lengths are never compared. Fewer than ``k`` others give fewer rows.
    """
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"),
                             F.coalesce(is_query, F.lit(False)).alias("ask"))
              .filter(F.col("id").isNotNull()).where(F.size("v") > 0)
              .where(F.forall("v", lambda x: F.coalesce(
                  x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
              .where(F.exists("v", lambda x: x != 0))
              .groupBy("id", "v").agg(F.max("ask").alias("ask")).withColumn("dim", F.size("v")))
    n, n_queries = usable.agg(F.count("*"), F.count(F.when(F.col("ask"), 1))).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    place = lambda count: F.pmod(F.xxhash64("id", "v"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    placed = usable.withColumn("block", place(blocks)).withColumn("held", F.lit(True)) \
        .withColumn("bound", F.lit(float("nan")))
    found = placed.groupBy("dim", "block").applyInArrow(_search(k), FOUND)
    if blocks > 1:
        found = kept(found.distinct(), "neighbours")
        bounds = _ranked(found, k).filter(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
        asked = (placed.filter("ask").withColumn("home", F.col("block")).withColumn("block", every(blocks))
                 .filter("block != home").drop("home").join(bounds, "id", "left")
                 .withColumn("bound", F.coalesce("score", "bound")).drop("score")
                 .withColumn("held", F.lit(False)).withColumn("query_block", place(query_blocks)))
        data = placed.withColumn("ask", F.lit(False)).withColumn("query_block", every(query_blocks))
        found = found.union(data.unionByName(asked).groupBy("dim", "block", "query_block")
                            .applyInArrow(_search(k), FOUND))
    return _ranked(found.distinct(), k).select("query_id", "rank", "vec_id", "score")


def neighbours_report(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest of every fiftieth vector among all of ``embeddings``."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
