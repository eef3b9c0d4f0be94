"""Combining per-key aggregates: outer merges and de-duplicating unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_totals(left: DataFrame, right: DataFrame, how: str,
                 on: str = "client_id") -> DataFrame:
    """Join two per-key aggregates; ``how`` is ``left``, ``right`` or ``full``.

    With ``full`` the key is coalesced from both sides by the join itself.
    """
    if how not in ("left", "right", "full"):
        raise ValueError(f"unsupported merge: {how}")
    return left.join(right, on, how)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Union by column name that removes repeated rows, nulls compared equal
    (SQL ``UNION``)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def full_merge_as_union(left: DataFrame, right: DataFrame, on: str,
                        left_value: str, right_value: str) -> DataFrame:
    """The full outer merge written as the union of a left and a right merge
    with the key taken from whichever side has it. Equal to
    ``merge_totals(..., "full")`` when keys are unique and non-null."""
    a, b = left.alias("a"), right.alias("b")
    cond = F.col(f"a.{on}") == F.col(f"b.{on}")
    cols = [F.coalesce(F.col(f"a.{on}"), F.col(f"b.{on}")).alias(on),
            F.col(f"a.{left_value}"), F.col(f"b.{right_value}")]
    l_side = a.join(b, cond, "left").select(*cols)
    r_side = a.join(b, cond, "right").select(*cols)
    return union_distinct(l_side, r_side)
