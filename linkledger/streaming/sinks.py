"""Idempotent, additive merge of micro-batches into a keyed, versioned table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.sources.tables import commit_version, last_commit, read_current


def add_batches(table: str, keys: list[str], aggregate: Callable[[DataFrame], DataFrame],
                nullable_sums: tuple[str, ...] = (),
                counts: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that aggregates each micro-batch as an
    ordinary batch query and adds it into ``table`` by key.

    Sums and counts are additive, so no streaming state is kept: a key's
    total is its stored total plus the batch's. A sum stays null only while
    every contribution is null. Batches already merged are skipped, so a
    batch replayed after a restart is not counted twice.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = last_commit(spark, table)
        if marker is not None and marker["batch_id"] >= batch_id:
            return
        delta = aggregate(batch)
        current = read_current(spark, table)
        if current is None:
            merged = delta
        else:
            old, new = current.alias("old"), delta.alias("new")
            joined = old.join(new, keys, "full")
            merged = joined.select(
                *keys,
                *[F.when(F.col(f"old.{c}").isNull() & F.col(f"new.{c}").isNull(), None)
                  .otherwise(F.coalesce(F.col(f"old.{c}"), F.lit(0.0))
                             + F.coalesce(F.col(f"new.{c}"), F.lit(0.0))).alias(c)
                  for c in nullable_sums],
                *[(F.coalesce(F.col(f"old.{c}"), F.lit(0))
                   + F.coalesce(F.col(f"new.{c}"), F.lit(0))).alias(c) for c in counts])
        commit_version(spark, table, merged.select(delta.columns), {"batch_id": batch_id})

    return merge
