"""Catalogue changes under the foreign key against a plain replay in order."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from linkledger.plans import loads
from linkledger.sources.tables import read_table

CHANGES = ("change_id long, changed_at timestamp_ntz, op string, product_id long, new_product_id long, "
           "new_product_type string, new_product_name string")
TX = "date date, order_id long, client_id long, prod_id long, prod_price double, prod_qty int"


def plain(products, sold, changes):
    """products: {id: (type, name)}; sold: Counter of product ids. Changes both."""
    outcomes = []
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        op, old, new = (c["op"] or "").upper(), c["product_id"], c["new_product_id"]
        values = (c["new_product_type"], c["new_product_name"])
        removed = 0
        if op == "UPDATE" and old in products:
            new = old if new is None else new
            values = tuple(b if b is not None else a for a, b in zip(products[old], values))
        bad = None in (new, *values) or len(values[0]) > 10 or len(values[1]) > 64
        if op in ("UPDATE", "DELETE") and old not in products:
            outcome = "absent"
        elif op not in ("INSERT", "UPDATE", "DELETE") or (op != "DELETE" and bad):
            outcome = "invalid"
        elif (op == "INSERT" or (op == "UPDATE" and new != old)) and new in products:
            outcome = "duplicate"
        elif op == "UPDATE" and new != old and sold[old]:
            outcome = "restricted"
        else:
            outcome = "applied"
            if op != "INSERT":
                del products[old]
            if op == "DELETE":
                removed = sold.pop(old, 0)
            else:
                products[new] = values
        outcomes.append((c["change_id"], outcome, removed))
    return sorted(outcomes)


def run(spark, base, products, tx, changes):
    got = loads.catalogue_constraints_job(spark, products, tx, changes, f"{base}/p", f"{base}/t", f"{base}/o")
    sold = Counter(r.prod_id for r in tx.select("prod_id").collect())
    stock = {r.product_id: (r.product_type, r.product_name) for r in products.collect()}
    expected = plain(stock, sold, [r.asDict() for r in changes.collect()])
    assert sorted(map(tuple, got.collect())) == expected
    left = spark.read.parquet(f"{base}/p").select("product_id", "product_type", "product_name")
    assert sorted(map(tuple, left.collect())) == sorted((i, *v) for i, v in stock.items())
    assert Counter(r.prod_id for r in spark.read.parquet(f"{base}/t").collect()) == +sold
    return Counter(outcome for _, outcome, _ in expected)


def test_made_up_changes_that_depend_on_each_other(spark, scratch_dir):
    rng, day = random.Random(4), dt.datetime(2020, 1, 1)
    products = spark.createDataFrame([(i, "DECO", f"n{i}") for i in range(30)],
                                     "product_id long, product_type string, product_name string")
    tx = spark.createDataFrame([(day.date(), k, 1, rng.randrange(0, 30, 2), 1.0, 1) for k in range(60)], TX)
    some = lambda *values: rng.choice(values)
    changes = [(k, day + dt.timedelta(hours=rng.randrange(60)), some("INSERT", "update", "UPDATE", "DELETE", "MERGE"),
                i, some(i, i, None, rng.randrange(60)), some(None, "MEUBLE", "far too long"),
                some("new", None, "x" * 65, "other")) for k, i in enumerate(rng.choices(range(45), k=400))]
    outcomes = run(spark, scratch_dir, products, tx, spark.createDataFrame(changes, CHANGES))
    assert set(outcomes) == {"absent", "invalid", "duplicate", "restricted", "applied"}


def test_a_product_can_move_once_its_sales_are_gone(spark, scratch_dir):
    # Made-up chain: restricted, deleted with its sale, added again, moved twice.
    at = dt.datetime(2020, 1, 1)
    steps = [("UPDATE", 1, 2, None, None), ("DELETE", 1, None, None, None), ("INSERT", 1, 1, "DECO", "again"),
             ("UPDATE", 1, 2, None, None), ("UPDATE", 1, 3, None, None), ("UPDATE", 2, 3, "MEUBLE", None)]
    changes = spark.createDataFrame([(k, at, *s) for k, s in enumerate(steps)], CHANGES)
    products = spark.createDataFrame([(1, "DECO", "Vase")], "product_id long, product_type string, product_name string")
    tx = spark.createDataFrame([(at.date(), 1, 1, 1, 1.0, 1)], TX)
    assert run(spark, scratch_dir, products, tx, changes) == {"restricted": 1, "applied": 4, "absent": 1}
    assert run(spark, scratch_dir, products, tx.limit(0), changes.limit(0)) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables(spark, scratch_dir, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    products = loads.product_load_job(spark, read_table(spark, root, "product_nomenclature"),
                                      f"{scratch_dir}/lp", f"{scratch_dir}/lq")
    tx = loads.transaction_load_job(spark, read_table(spark, root, "transactions"), f"{scratch_dir}/lp",
                                    f"{scratch_dir}/lt", f"{scratch_dir}/ltq")
    changes = read_table(spark, root, "nomenclature_changes").unionByName(
        read_table(spark, root, "nomenclature_renumberings"))
    assert run(spark, scratch_dir, products, tx, changes)["applied"] > 0
