"""Applying a catalogue change log (INSERT / UPDATE / DELETE) in order.

A change can renumber a product, so changes interact through product ids. Ids
are grouped into connected components of the renumbering graph; each
component (its current rows and its changes) is replayed in change order by a
small pandas function, while untouched products never leave the JVM. Components
share no id, so many are replayed in one call: most have a row or two, which cost
far less than a call. Both the final catalogue and the validity-interval history
come from the same replay.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.config import ship_by_value
from linkledger.operators.graph import component_labels, undirected
from linkledger.schemas import PRODUCT_HISTORY

_REPLAY_INPUT = ("component", "is_change", "change_id", "changed_at", "op",
                 "product_id", "new_product_id", "product_type", "product_name")


def _value(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def replay_changes(rows: pd.DataFrame) -> pd.DataFrame:
    """Replay whole components: starting rows first, then changes in
    (changed_at, change_id) order. Returns every version with its interval."""
    state: dict = {}
    out: list = []

    def close(pid, at):
        ptype, pname, since = state.pop(pid)
        if since is None or since != at:
            out.append((pid, ptype, pname, since, at, False))

    start = rows[~rows["is_change"]]
    for r in start.itertuples(index=False):
        state[int(r.product_id)] = (_value(r.product_type), _value(r.product_name), None)
    changes = rows[rows["is_change"]].sort_values(["changed_at", "change_id"])
    for c in changes.itertuples(index=False):
        op = (c.op or "").upper()
        at = c.changed_at
        pid = int(c.product_id)
        new_id = int(c.new_product_id)
        if op == "INSERT":
            if new_id in state:
                close(new_id, at)
            state[new_id] = (_value(c.product_type), _value(c.product_name), at)
        elif op == "UPDATE":
            if pid not in state:
                continue
            ptype, pname, _ = state[pid]
            ntype = _value(c.product_type)
            nname = _value(c.product_name)
            ntype = ptype if ntype is None else ntype
            nname = pname if nname is None else nname
            if (new_id, ntype, nname) == (pid, ptype, pname):
                continue
            close(pid, at)
            if new_id != pid and new_id in state:
                close(new_id, at)
            state[new_id] = (ntype, nname, at)
        elif op == "DELETE":
            if pid in state:
                close(pid, at)
    for pid, (ptype, pname, since) in state.items():
        out.append((pid, ptype, pname, since, None, True))
    return pd.DataFrame(out, columns=[f.name for f in PRODUCT_HISTORY.fields])


def _components(changes: DataFrame) -> DataFrame:
    """(product_id, component) for every id a change touches."""
    ids = (changes.select(F.col("product_id").alias("node"))
           .unionByName(changes.where(F.col("new_product_id").isNotNull())
                        .select(F.col("new_product_id").alias("node")))
           .distinct())
    links = changes.where(F.col("new_product_id").isNotNull()
                          & (F.col("new_product_id") != F.col("product_id")))
    edges = undirected(links, "product_id", "new_product_id")
    return ids.join(component_labels(edges), "node", "left").select(
        F.col("node").alias("product_id"), F.coalesce("label", "node").alias("component"))


def product_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every product version with ``valid_from`` / ``valid_to`` intervals.

    Starting rows have ``valid_from`` null; untouched products are one open
    version each and are not replayed.
    """
    ship_by_value(__name__)
    # Id columns hold no nulls on their way to pandas, which would turn them
    # into floats and lose digits of large ids.
    comp = _components(changes)
    start = products.select("product_id", "product_type", "product_name")
    untouched = start.join(comp, "product_id", "left_anti")
    touched_start = start.join(comp, "product_id").select(
        "component", F.lit(False).alias("is_change"),
        F.lit(0).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("string").alias("op"), "product_id",
        F.col("product_id").alias("new_product_id"),
        "product_type", "product_name")
    change_rows = changes.join(comp, "product_id").select(
        "component", F.lit(True).alias("is_change"), "change_id", "changed_at", "op",
        "product_id", F.coalesce("new_product_id", "product_id").alias("new_product_id"),
        F.col("new_product_type").alias("product_type"),
        F.col("new_product_name").alias("product_name"))
    calls = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replayed = (touched_start.unionByName(change_rows)
                .groupBy(F.pmod(F.xxhash64("component"), F.lit(calls)))
                .applyInPandas(replay_changes, PRODUCT_HISTORY))
    open_versions = untouched.select(
        "product_id", "product_type", "product_name",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return open_versions.unionByName(replayed)


def apply_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue after every change: the current versions."""
    return (product_history(products, changes).where(F.col("is_current"))
            .select("product_id", "product_type", "product_name"))
