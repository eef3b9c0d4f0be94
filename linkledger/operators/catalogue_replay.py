"""Applying catalogue changes under a declared foreign key.

Transactions refer to products. A product may not be renumbered while some still
name it, and deleting it deletes them too, so what becomes of a change depends on
the changes before it and on the transactions left by then.

Whether a change is well formed can be told from the change alone, since stored
values are never null nor too long. For products that no change renumbers, a
product is there exactly if the last well-formed INSERT or DELETE of its id was an
INSERT: a window answers that. Only products linked by renumberings are replayed
in order, one group of linked ids at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.config import ship_by_value
from linkledger.operators.graph import component_labels, undirected
from linkledger.schemas import PRODUCT_NAME_WIDTH, PRODUCT_TYPE_WIDTH

RESULT = ("change_id long, outcome string, removed_rows long, product_id long, product_type string, "
          "product_name string")
VALUES = ["product_id", "product_type", "product_name"]


def well_formed() -> Column:
    """Whether a change names a known operation and values that the table accepts."""
    widths = ((F.col("product_type"), PRODUCT_TYPE_WIDTH), (F.col("product_name"), PRODUCT_NAME_WIDTH))
    fits = F.lit(True)
    given = F.col("new_id").isNotNull()
    for value, width in widths:
        fits = fits & (value.isNull() | (F.length(value) <= width))
        given = given & value.isNotNull()
    return F.coalesce((F.col("op") == "DELETE") | (fits & (F.col("op") == "UPDATE"))
                      | (fits & given & (F.col("op") == "INSERT")), F.lit(False))


def _events(changes: DataFrame) -> DataFrame:
    """Changes with the id that they are about."""
    return (changes.select("change_id", "changed_at", F.upper("op").alias("op"),
                           F.col("product_id").alias("old_id"), F.col("new_product_id").alias("new_id"),
                           F.col("new_product_type").alias("product_type"),
                           F.col("new_product_name").alias("product_name"))
            .withColumn("valid", well_formed())
            .withColumn("product_id", F.when(F.col("op") == "INSERT", F.coalesce("new_id", "old_id"))
                        .otherwise(F.col("old_id"))))


def replay_linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Replay one group of linked ids: what became of each change, then the
    products left (with a null ``change_id``). Starting rows have no ``op``."""
    start = rows["op"].isna() & rows["change_id"].isna()
    stock = {r.product_id: (r.product_type, r.product_name) for r in rows[start].itertuples()}
    sold = {r.product_id: r.refs for r in rows[start].itertuples()}
    out = []
    for c in rows[~start].sort_values(["changed_at", "change_id"]).itertuples():
        pid, removed = c.product_id, 0
        target = pid if pd.isna(c.new_id) else c.new_id
        moves = c.op == "UPDATE" and target != pid
        if c.op in ("UPDATE", "DELETE") and pid not in stock:
            outcome = "absent"
        elif not c.valid:
            outcome = "invalid"
        elif (c.op == "INSERT" or moves) and target in stock:
            outcome = "duplicate"
        elif moves and sold.get(pid):
            outcome = "restricted"
        else:
            outcome = "applied"
            old = stock.pop(pid, (None, None))
            if c.op == "DELETE":
                removed = sold.pop(pid, 0)
            else:
                stock[target] = tuple(o if pd.isna(n) else n for o, n in zip(old, (c.product_type, c.product_name)))
        out.append((c.change_id, outcome, removed, pid, None, None))
    out += [(None, None, None, pid, *values) for pid, values in stock.items()]
    frame = pd.DataFrame(out, columns=["change_id", "outcome", "removed_rows", *VALUES])
    return frame.astype({c: "Int64" for c in ("change_id", "removed_rows", "product_id")})


def _windowed(start: DataFrame, events: DataFrame) -> DataFrame:
    """The same result for products that no change renumbers."""
    before = (Window.partitionBy("product_id").orderBy("changed_at", "change_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    sets = F.when(F.col("valid") & (F.col("op") == "INSERT"), True).when(F.col("op") == "DELETE", False)
    stock = start.select("product_id", "refs", F.lit(True).alias("stocked"))
    judged = (events.join(stock, "product_id", "left")
              .withColumn("there", F.coalesce(F.last(sets, ignorenulls=True).over(before), "stocked", F.lit(False)))
              .withColumn("deleted", F.count(F.when(F.col("op") == "DELETE", 1)).over(before) > 0)
              .withColumn("outcome", F.when(F.col("op").isin("UPDATE", "DELETE") & ~F.col("there"), "absent")
                          .when(~F.col("valid"), "invalid")
                          .when((F.col("op") == "INSERT") & F.col("there"), "duplicate").otherwise("applied")))
    removes = (F.col("outcome") == "applied") & (F.col("op") == "DELETE") & ~F.col("deleted")
    outcomes = judged.select("change_id", "outcome",
                             F.when(removes, F.coalesce("refs", F.lit(0))).otherwise(0).alias("removed_rows"),
                             "product_id", F.lit(None).cast("string").alias("product_type"),
                             F.lit(None).cast("string").alias("product_name"))
    # The last value given to a product stands, be it there at the start or not.
    steps = (judged.where("outcome = 'applied'").select("changed_at", "change_id", "op", *VALUES)
             .unionByName(start.select(F.lit("INSERT").alias("op"), *VALUES), allowMissingColumns=True))
    order = F.struct("changed_at", "change_id")      # nulls, the starting rows, come first
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(order, c)))[c].alias(c)
    exists = F.max(F.when(F.col("op") != "UPDATE", F.struct(order, "op")))["op"].alias("op")
    left = (steps.groupBy("product_id").agg(latest("product_type"), latest("product_name"), exists)
            .where("op = 'INSERT'"))
    return outcomes.unionByName(left.select(*VALUES), allowMissingColumns=True)


def replay_with_references(products: DataFrame, references: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` in order to ``products`` while ``references`` (``product_id,
    refs``) says how many transactions name each.

    Returns one row per change with its ``outcome`` and ``removed_rows``, and one row
    per product left, whose ``change_id`` is null.
    """
    ship_by_value(__name__)
    start = products.select(*VALUES).join(references, "product_id", "left").fillna(0, ["refs"])
    events = _events(changes)
    moving = events.where("op = 'UPDATE' and new_id != old_id")
    linked = component_labels(undirected(moving, "old_id", "new_id")).select(
        F.col("node").alias("product_id"), F.col("label").alias("component"))
    together = (events.unionByName(start, allowMissingColumns=True).join(linked, "product_id")
                .groupBy("component").applyInPandas(replay_linked, RESULT))
    apart = _windowed(start.join(linked, "product_id", "left_anti"),
                      events.join(linked, "product_id", "left_anti"))
    return together.unionByName(apart)
