"""Set similarity between groups (Jaccard).

Input is a relation of distinct (group, item) pairs. :func:`jaccard_pairs` never
forms all pairs of groups. It uses prefix filtering: items are ordered from
rarest to most common, and two sets with Jaccard at least ``t`` must share an
item among the first ``|s| - ceil(t |s|) + 1`` of each. Common items are
therefore rarely in a prefix, candidates stay few, and each candidate's overlap
is then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.config import ensure_checkpoint_dir


def _overlaps(candidates: DataFrame, sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Exact shared count and Jaccard for candidate pairs (a, b)."""
    a_items = sets.select(F.col("group").alias("a"), "item")
    b_items = sets.select(F.col("group").alias("b"), "item")
    shared = (candidates.join(a_items, "a").join(b_items, ["b", "item"])
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    sa = sizes.select(F.col("group").alias("a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("group").alias("b"), F.col("size").alias("size_b"))
    return (shared.join(sa, "a").join(sb, "b")
            .withColumn("jaccard", F.col("shared") / (F.col("size_a") + F.col("size_b")
                                                     - F.col("shared"))))


def materialise_sets(sets: DataFrame) -> DataFrame:
    """The (group, item) relation is read by several branches of the plan;
    it is written once to the checkpoint folder instead of being derived
    again in each branch."""
    ensure_checkpoint_dir(sets.sparkSession)
    return sets.checkpoint()


def jaccard_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Unordered pairs (a < b) of groups with Jaccard >= ``threshold`` > 0:
    (a, b, shared, jaccard)."""
    sets = materialise_sets(sets)
    sizes = sets.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    freq = sets.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    ranked = sets.join(freq, "item").join(sizes, "group")
    pos = F.row_number().over(Window.partitionBy("group").orderBy("freq", "item"))
    # Rounding must not shorten a prefix, so products are taken a little lower.
    prefix_len = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - 1e-9) + 1
    prefixes = (ranked.withColumn("pos", pos).where(F.col("pos") <= prefix_len)
                .select("group", "item", "size"))
    pa = prefixes.select(F.col("group").alias("a"), "item", F.col("size").alias("sa"))
    pb = prefixes.select(F.col("group").alias("b"), "item", F.col("size").alias("sb"))
    candidates = (pa.join(pb, "item").where(F.col("a") < F.col("b"))
                  .where((F.col("sb") >= threshold * F.col("sa") - 1e-9)
                         & (F.col("sa") >= threshold * F.col("sb") - 1e-9))
                  .select("a", "b").distinct())
    return (_overlaps(candidates, sets, sizes)
            .where(F.col("jaccard") >= threshold).select("a", "b", "shared", "jaccard"))
