"""Counting and ranking operators.

Rankings by a count take their cut-off from the distinct counts, not from the
rows: each partition sends only its best few counts on, and the rows that reach
the cut-off are then picked by a join with these. Rows that tie, however many,
are never gathered in one task. Both sides of the join read the same shuffled
data, which Spark therefore computes once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, by: str | list[str], of: str,
                    name: str) -> DataFrame:
    """Number of distinct non-null ``of`` values per group.

    Planned as a partial aggregate on (group, value) and then a count per
    group, so a hot group is pre-aggregated before it is shuffled.
    """
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.count_distinct(of).alias(name))


def _with_place(df: DataFrame, score: str, best: int, by: list[str] | None = None) -> DataFrame:
    """Rows holding one of the ``best`` highest distinct scores (of their
    group), nulls last, with the score's place in ``_place``."""
    keys = by or []
    down = Window.partitionBy(*keys).orderBy(F.col(score).desc_nulls_last())
    places = (df.select(*keys, score).distinct()
              .withColumn("_place", F.row_number().over(down)).where(F.col("_place") <= best))
    names = [f"_of_{i}" for i in range(len(keys) + 1)]
    places = places.select(*[F.col(k).alias(n) for k, n in zip([*keys, score], names)], "_place")
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip([*keys, score], names)]
    # Without groups there are at most ``best`` places.
    return df.join(places if keys else F.broadcast(places), same).drop(*names)


def top_with_ties(df: DataFrame, score: str, by: list[str] | None = None) -> DataFrame:
    """Rows whose ``score``, a count, equals the largest (of their group)."""
    return _with_place(df, score, 1, by).drop("_place")


def dense_top(df: DataFrame, score: str, ranks: int, name: str = "rank") -> DataFrame:
    """Rows in the ``ranks`` best dense ranks by ``score``, a count, descending."""
    return _with_place(df, score, ranks).withColumnRenamed("_place", name)


def rank_top_k(df: DataFrame, score: str, k: int, name: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` by ``score`` descending, nulls last, with gaps
    after ties, so every row tied at rank ``k`` is kept.

    For scores of any type, sums of fractions included: these may differ in the
    last digit when computed again, so rows are ranked directly. Partitions send
    only their own best ``k`` and ties to the final window.
    """
    w = Window.orderBy(F.col(score).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
