"""Merges into the current transaction table touch only what they change."""

import datetime as dt
import os

import pytest
from linkledger.plans import loads

TX = ("date date, order_id long, client_id long, prod_id long, prod_price double, prod_qty int, "
      "ingested_at timestamp_ntz")


def tx(spark, *rows):
    """Made-up transactions: (order, quantity, day of arrival)."""
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [(day, order, None, 1, 2.0, qty, dt.datetime(2020, 1, 1) + dt.timedelta(days=at))
         for order, qty, at in rows], TX)


def test_no_transactions_give_empty_tables(spark, scratch_dir):
    none = tx(spark, (1, 1, 1)).where("false")
    assert loads.transaction_load_impact_job(spark, f"{scratch_dir}/a", none).collect() == []
    assert loads.transactions_upsert_job(spark, f"{scratch_dir}/b", loads.loads_by_quarter(none)).collect() == []
