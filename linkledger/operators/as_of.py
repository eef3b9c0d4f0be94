"""Joining facts with the version of a record that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_at(facts: DataFrame, versions: DataFrame, key: str, at: str, values: list[str],
             valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Add ``values`` of the version of ``key`` that was valid at the time ``at``.

    A version holds from ``valid_from`` (null: always before) up to but not at
    ``valid_to`` (null: still), and versions of a key don't overlap. Facts without a
    valid version get nulls; none is lost or doubled.

    Facts and versions of a key are put in one order of time, where a fact takes
    the last version before it. So the work grows with both, not with the number of
    versions that a fact has to be tested against.
    """
    starts = versions.where(F.col(key).isNotNull()).select(
        F.col(key), F.col(valid_from).alias("_at"),
        F.struct(F.col(valid_to).alias("until"), *values).alias("_version"))
    timed = facts.withColumn("_at", F.col(at)).withColumn("_is_fact", F.lit(True))
    order = Window.partitionBy(key).orderBy(F.col("_at").asc_nulls_first(), F.col("_is_fact").asc_nulls_first())
    joined = (timed.unionByName(starts, allowMissingColumns=True)
              .withColumn("_last", F.last("_version", ignorenulls=True).over(order)).where("_is_fact"))
    holds = F.col("_last.until").isNull() | (F.col("_last.until") > F.col("_at"))
    return joined.select(*facts.columns, *[F.when(holds, F.col(f"_last.{v}")).alias(v) for v in values])
