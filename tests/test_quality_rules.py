"""Constraint checks and transaction reports on small invented rows."""

import datetime as dt
from collections import Counter

from linkledger.operators import integrity
from linkledger.plans import quality, sales
from linkledger.schemas import PRODUCTS, TRANSACTIONS

D = dt.date


def ts(day, hour=10):
    return dt.datetime(2020, 1, day, hour)


# Transaction rows made up for the tests.
TX = [
    (D(2020, 1, 1), 1, None, 10, None, 2, ts(1)),
    (D(2020, 1, 1), 1, 5, 11, 3.0, 1, ts(4)),
    (D(2020, 1, 1), 1, 4, 11, 3.0, 1, ts(4)),
    (D(2020, 1, 2), 2, 6, 10, 0.0, -1, ts(2, 23)),
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_missing_columns_are_named_in_order(spark):
    tx = spark.createDataFrame(TX, TRANSACTIONS)
    got = integrity.null_violations(tx, quality.TX_REQUIRED).select("order_id", "missing")
    assert rows(got) == Counter([(1, "client_id,prod_price")])


def test_late_arrivals(spark):
    tx = spark.createDataFrame(TX, TRANSACTIONS)
    got = {r["date"]: tuple(r)[1:] for r in sales.late_arrivals(tx).collect()}
    assert got == {D(2020, 1, 1): (3, 2, 3, 6.0), D(2020, 1, 2): (1, 0, 0, None)}


def test_order_totals(spark):
    tx = spark.createDataFrame(TX, TRANSACTIONS)
    got = {r["order_id"]: tuple(r)[1:] for r in sales.order_totals(tx).collect()}
    assert got == {1: (4, D(2020, 1, 1), 3, 4, 6.0), 2: (6, D(2020, 1, 2), 1, -1, -0.0)}


def test_duplicate_keys_count_versions(spark):
    tx = spark.createDataFrame(TX + [TX[1]], TRANSACTIONS)
    got = rows(quality.transaction_duplicate_keys(tx).select(
        "order_id", "prod_id", "rows", "versions"))
    assert got == Counter([(1, 11, 3, 2)])


def test_width_violations_count_code_points(spark):
    products = spark.createDataFrame(
        [(1, "DÉCORATION", "x" * 64), (2, "DÉCORATIONS", None), (3, "DECO", "é" * 65)],
        PRODUCTS)
    got = rows(quality.product_length_violations(products))
    assert got == Counter([(2, 11, None), (3, 4, 65)])
