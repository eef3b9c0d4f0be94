"""Sales reports on small invented rows (all values made up)."""

import datetime as dt
from collections import Counter

import pytest

from linkledger.operators.merging import merge_totals
from linkledger.plans import sales
from linkledger.schemas import PRODUCTS, TRANSACTIONS

D = dt.date
TS = dt.datetime(2021, 1, 1)
TX = [
    (D(2019, 12, 31), 1, 10, 1, 100.0, 1, TS),
    (D(2020, 1, 1), 2, 10, 1, 100.0, 2, TS),
    (D(2020, 1, 1), 2, 10, 2, 2.5, 3, TS),
    (D(2020, 6, 1), 3, 20, 2, 0.0, 5, TS),
    (D(2020, 6, 1), 4, 30, 3, 8.0, 1, TS),
    (D(2020, 12, 31), 5, 40, 1, 75.0, 0, TS),
    (D(2021, 1, 1), 6, 40, 2, 9.0, 1, TS),
    (D(2020, 3, 3), 7, None, 1, 5.0, 1, TS),
    (D(2020, 3, 3), 8, 50, 2, None, 1, TS),
]
PRODUCT_ROWS = [(1, "MEUBLE", "Desk"), (2, "DECO", "Vase"), (3, "JARDIN", "Rake")]


@pytest.fixture
def tables(spark):
    return (spark.createDataFrame(TX, TRANSACTIONS),
            spark.createDataFrame(PRODUCT_ROWS, PRODUCTS))


def test_daily_revenue_bounds_and_order(tables):
    tx, _ = tables
    got = [tuple(r) for r in sales.daily_revenue(tx).collect()]
    assert got == [(D(2020, 1, 1), 207.5), (D(2020, 3, 3), 5.0), (D(2020, 6, 1), 8.0),
                   (D(2020, 12, 31), 0.0)]


def test_null_differs_from_zero_in_the_pivot(tables):
    tx, products = tables
    got = Counter(tuple(r) for r in sales.client_category_revenue(tx, products).collect())
    assert got == Counter([(10, 200.0, 7.5), (20, None, 0.0), (40, 0.0, None),
                           (50, None, None)])


def test_merges_keep_their_side(tables, spark):
    tx, products = tables
    m = sales.category_client_revenue(tx, products, "MEUBLE")
    d = sales.category_client_revenue(tx, products, "DECO")
    left = Counter(tuple(r) for r in merge_totals(m, d, "left").collect())
    right = Counter(tuple(r) for r in merge_totals(m, d, "right").collect())
    assert left == Counter([(10, 200.0, 7.5), (40, 0.0, None)])
    assert right == Counter([(10, 200.0, 7.5), (20, None, 0.0), (50, None, None)])
    totals = sales.furniture_decor_totals(tx, products)
    assert Counter(tuple(r) for r in sales.furniture_decor_merge(totals, "meuble")
                   .collect()) == left
    assert Counter(tuple(r) for r in sales.furniture_decor_merge(totals, "deco")
                   .collect()) == right


def test_share_is_null_without_spend(tables):
    tx, products = tables
    got = dict(tuple(r) for r in sales.client_category_share(tx, products).collect())
    assert got == {10: 200.0 / 207.5, 20: None, 40: None, 50: None}


def test_top_k_keeps_ties_at_the_cut(spark):
    rows = [(D(2020, 1, 1), i, c, 1, v, 1, TS)
            for i, (c, v) in enumerate([(1, 9.0), (2, 9.0), (3, 5.0), (4, 5.0), (5, 1.0)])]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    got = sorted(tuple(r) for r in sales.client_revenue_top_k(tx, k=3).collect())
    assert got == [(1, 9.0, 1), (2, 9.0, 1), (3, 5.0, 3), (4, 5.0, 3)]


def test_rollup_levels(tables):
    tx, products = tables
    got = {(r["level"], r["month"], r["product_type"]): (r["ventes"], r["lines"])
           for r in sales.monthly_category_rollup(tx, products).collect()}
    assert got[("all", None, None)] == (220.5, 7)
    assert got[("month", D(2020, 1, 1), None)] == (207.5, 2)
    assert got[("detail", D(2020, 3, 1), "DECO")] == (None, 1)


def test_basket_pairs_respect_support(spark):
    rows = [(D(2020, 1, 1), o, 1, p, 1.0, 1, TS)
            for o in range(3) for p in (1, 2, 3)] + [(D(2020, 1, 1), 9, 1, 1, 1.0, 1, TS)]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    got = Counter(tuple(r) for r in sales.basket_product_pairs(tx, min_orders=3).collect())
    assert got == Counter([(1, 2, 3), (1, 3, 3), (2, 3, 3)])


def test_pivot_equals_full_merge_equals_union_of_outer_merges(tables):
    from linkledger.operators.merging import full_merge_as_union
    tx, products = tables
    m = sales.category_client_revenue(tx, products, "MEUBLE").withColumnRenamed(
        "ventes", "ventes_meuble")
    d = sales.category_client_revenue(tx, products, "DECO").withColumnRenamed(
        "ventes", "ventes_deco")
    pivot = Counter(tuple(r) for r in sales.client_category_revenue(tx, products).collect())
    full = Counter(tuple(r) for r in merge_totals(m, d, "full").collect())
    union = Counter(tuple(r) for r in full_merge_as_union(
        m, d, "client_id", "ventes_meuble", "ventes_deco").collect())
    assert pivot == full == union


def test_top_k_puts_null_revenue_last(spark):
    rows = [(D(2020, 1, 1), 1, 1, 1, 5.0, 1, TS), (D(2020, 1, 1), 2, 2, 1, None, 1, TS),
            (D(2020, 1, 1), 3, 3, 1, 1.0, 1, TS)]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    got = sorted(tuple(r) for r in sales.client_revenue_top_k(tx, k=3).collect())
    assert got == [(1, 5.0, 1), (2, None, 3), (3, 1.0, 2)]


def test_running_total_and_as_of_cutoff(spark):
    import datetime as dt
    t0 = dt.datetime(2021, 1, 5, 0, 0, 0)
    # Rows made up for the test.
    tx = spark.createDataFrame([
        (D(2020, 3, 1), 1, 1, 1, 2.0, 2, t0),
        (D(2020, 3, 2), 2, None, 1, None, 1, t0),
        (D(2020, 3, 3), 3, 2, 1, 1.5, 2, t0 + dt.timedelta(microseconds=1)),
    ], TRANSACTIONS)
    cumulative = [tuple(r) for r in sales.cumulative_daily_revenue(tx).orderBy("date")
                  .collect()]
    assert cumulative == [(D(2020, 3, 1), 4.0, 4.0), (D(2020, 3, 2), None, 4.0),
                          (D(2020, 3, 3), 3.0, 7.0)]
    as_of = {r["date"]: (r["ventes"], r["rows"]) for r in sales.revenue_as_of(tx).collect()}
    assert as_of == {D(2020, 3, 1): (4.0, 1), D(2020, 3, 2): (None, 1)}
    clients = {r["date"]: (r["clients"], r["orders"])
               for r in sales.daily_distinct_clients(tx).collect()}
    assert clients[D(2020, 3, 2)] == (0, 1)


def test_empty_period_still_has_a_grand_total(spark):
    from linkledger.schemas import PRODUCTS, TRANSACTIONS
    got = sales.monthly_category_rollup(spark.createDataFrame([], TRANSACTIONS),
                                        spark.createDataFrame([], PRODUCTS)).collect()
    assert [tuple(r) for r in got] == [("all", None, None, None, 0)]
