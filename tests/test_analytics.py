"""Segments and forecast: structural checks and held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from linkledger.plans import analytics
from linkledger.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def daily(tx):
    return tx.groupBy("date").agg(
        F.coalesce(F.sum(F.col("prod_price") * F.col("prod_qty")), F.lit(0.0)).alias("v"))


def test_forecast_beats_the_mean_on_held_out_weeks(spark, root):
    tx = read_table(spark, root, "transactions")
    cutoff = "2021-06-02"
    history = tx.where(F.col("date") < cutoff)
    forecast = analytics.daily_revenue_forecast(history, 28)
    rows = forecast.orderBy("date").collect()
    assert len(rows) == 28
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in rows)
    last = history.agg(F.max("date")).first()[0]
    assert (rows[0]["date"] - last).days == 1
    actual = daily(tx.where(F.col("date") >= cutoff))
    mean = daily(history).agg(F.avg("v")).first()[0]
    errors = forecast.join(actual, "date").agg(
        F.avg(F.abs(F.col("forecast") - F.col("v"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("v"))).alias("baseline")).first()
    assert errors["model"] <= errors["baseline"]


def test_segments_cover_each_buyer_once_with_exact_spend(spark, root):
    tx = read_table(spark, root, "transactions")
    products = read_table(spark, root, "product_nomenclature")
    segments = analytics.client_spend_segments(tx, products, k=4)
    got = {r["client_id"]: r for r in segments.collect()}
    spend = (tx.where(F.col("client_id").isNotNull())
             .join(products.select(F.col("product_id").alias("prod_id")), "prod_id")
             .groupBy("client_id")
             .agg(F.sum(F.coalesce(F.col("prod_price") * F.col("prod_qty"), F.lit(0.0)))
                  .alias("v")))
    want = {r["client_id"]: r["v"] for r in spend.collect()}
    assert set(got) == set(want)
    assert all(abs(got[c]["ventes"] - v) <= 1e-6 * max(1.0, abs(v)) for c, v in want.items())
    assert {r["segment"] for r in got.values()} <= set(range(4))
    assert len({r["segment"] for r in got.values()}) > 1


def test_empty_history(spark):
    from linkledger.schemas import PRODUCTS, TRANSACTIONS
    tx = spark.createDataFrame([], TRANSACTIONS)
    products = spark.createDataFrame([], PRODUCTS)
    assert analytics.daily_revenue_forecast(tx).count() == 0
    assert analytics.client_spend_segments(tx, products).count() == 0
