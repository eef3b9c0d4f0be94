"""Mix document sources to target weights by repeating or thinning documents.

Sizes are summed per source, each source gets a target and thereby a repetition
rate, and every document is emitted ``floor(rate)`` times plus one more copy
with the fraction as its probability. That coin is a hash of the document id,
so reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from linkledger.llm.storage import kept
from linkledger.llm.tokens import SPACES
from linkledger.sources.tables import read_table

MAX_REPEATS = 3


def word_count(text: str | Column) -> Column:
    """Words of a text (runs without ASCII white space); null has none."""
    words = F.array_remove(F.split(text, SPACES), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long") if isinstance(text, Column) else \
        F.when(F.col(text).isNull(), F.lit(0)).otherwise(F.size(words)).cast("long")


def cyclic_weights(sources: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ..., ``cycle``, repeating over the sources in code
    point order, null last. The window sorts one row per source."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total size among sources by ``weight``.

    ``sources`` has one row per source with ``source_size`` and ``weight``. No
    target exceeds ``max_repeats`` times its source's size; what is above is
    shared again among the others by weight, until none is above. Adds
    ``target``.
    """
    most = F.col("source_size") * float(max_repeats)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        reached = F.col("weight") * level >= most
        row = sources.agg(F.sum(F.when(reached, most)).alias("taken"),
                          F.count(F.when(reached, 1)).alias("full"),
                          F.sum(F.when(~reached, F.col("weight"))).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (total - (row["taken"] or 0.0)) / row["open"]
    return sources.withColumn("target", F.when(reached, most).otherwise(F.col("weight") * level))


def _copies(rate: Column, id_col: str, seed: Column) -> Column:
    coin = F.pmod(F.xxhash64(seed, F.col(id_col)), F.lit(1 << 52)) / float(1 << 52)
    return F.floor(rate) + (coin < rate - F.floor(rate)).cast("long")


def copies(sized: DataFrame, targets: DataFrame, seeds: int = 16, size: str = "size",
           id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every document.

    The coins of ``seeds`` hash seeds are tried on the sizes and each source
    uses the seed that comes nearest to its target, which matters for sources
    of few or very uneven documents. Documents of a null source form a source
    of their own. A source without words has target 0 and is left out of the
    mix. Rows without an id share one coin. Existing columns of the three names
    are replaced.
    """
    rate = F.coalesce(F.col("_target") / F.nullif(F.col("_size"), F.lit(0)), F.lit(0.0))
    own = targets.select(F.col(source).alias("_source"), F.col("source_size").alias("_size"),
                         F.col("target").alias("_target"))
    match = F.col(source).eqNullSafe(F.col("_source"))
    tried = [F.struct(F.abs(F.sum(F.col(size) * _copies(rate, id_col, F.lit(seed)))
                            - F.first("_target")).alias("off"), F.lit(seed).alias("seed"))
             for seed in range(seeds)]
    best = (sized.select(source, size, id_col).join(own, match).groupBy("_source", "_size", "_target")
            .agg(F.array_min(F.array(*tried))["seed"].alias("_seed")))
    return (sized.join(F.broadcast(best), match)
            .withColumn("source_size", F.col("_size")).withColumn("target", F.col("_target"))
            .withColumn("copies", _copies(rate, id_col, F.col("_seed")))
            .drop("_source", "_size", "_target", "_seed"))


def mix(sized: DataFrame, size: str = "size", source: str = "source",
        id_col: str = "doc_id") -> DataFrame:
    """Documents with the number of copies that bring each source to its
    target; repeat a row by exploding ``sequence(1, copies)``."""
    totals = kept(sized.groupBy(source).agg(F.sum(size).cast("long").alias("source_size")), "sources")
    return copies(sized, source_targets(cyclic_weights(totals, source)), size=size, id_col=id_col,
                  source=source)


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every row of ``documents``."""
    docs = read_table(spark, root, "documents")
    sized = kept(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target",
                             (F.col("size") * F.col("copies")).alias("taken"), "copies")
