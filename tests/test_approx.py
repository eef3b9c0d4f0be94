"""Sketch-based reports stay within their error bounds of the exact answer."""

import math
import os

import pytest

from linkledger.plans import mentions, sales
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_distinct_drugs_estimate_within_five_percent(spark, root):
    exact = dict(duck(root).execute(mentions.JOURNAL_DRUG_COUNTS_SQL).fetchall())
    got = {r["journal"]: r["drugs_estimate"]
           for r in mentions.approx_distinct_drugs_per_journal_report(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[j] - n) <= 0.05 * n for j, n in exact.items())


def test_daily_clients_estimate_within_five_percent(spark, root):
    exact = dict(duck(root).execute(
        "SELECT date, count(DISTINCT client_id) FROM transactions GROUP BY date").fetchall())
    got = {r["date"]: r["clients_estimate"]
           for r in sales.approx_daily_distinct_clients_report(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_order_value_quantiles_pick_values_near_the_rank(spark, root):
    totals = duck(root).execute("""
        SELECT CAST(date_trunc('month', d) AS DATE) AS m, list(total ORDER BY total)
        FROM (SELECT order_id, min(date) AS d, sum(prod_price * prod_qty) AS total
              FROM transactions GROUP BY order_id)
        WHERE total IS NOT NULL AND d BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
        GROUP BY 1""").fetchall()
    by_month = dict(totals)
    got = sales.approx_order_value_quantiles_report(spark, root).collect()
    assert {r["month"] for r in got} == set(by_month)
    for r in got:
        values = by_month[r["month"]]
        n = len(values)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_all_null_clients_give_zero(spark):
    import datetime as dt

    from linkledger.schemas import TRANSACTIONS
    ts = dt.datetime(2020, 1, 1, 10)
    # Rows made up for the test: one day with only null clients.
    tx = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1, None, 1, 1.0, 1, ts),
         (dt.date(2020, 1, 1), 2, None, 1, 1.0, 1, ts),
         (dt.date(2020, 1, 2), 3, 7, 1, 1.0, 1, ts)], TRANSACTIONS)
    got = {r["date"]: r["clients_estimate"] for r in sales.approx_daily_distinct_clients(tx)
           .collect()}
    assert got == {dt.date(2020, 1, 1): 0.0, dt.date(2020, 1, 2): 1.0}
