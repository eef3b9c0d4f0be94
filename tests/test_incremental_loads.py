"""Loads that arrive in parts give the same tables as one load of everything."""

import datetime as dt

from linkledger.plans.loads import (
    product_load_job, sales_tables_job, transaction_load_job, transactions_upsert_job,
)

TX = ("date date, order_id long, client_id long, prod_id long, prod_price double, prod_qty int, "
      "ingested_at timestamp_ntz")


def tx(spark, *rows):
    """Made-up transactions: (order, quantity, day of arrival)."""
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [(day, order, 5, 1, 2.0, qty, dt.datetime(2020, 1, 1) + dt.timedelta(days=at))
         for order, qty, at in rows], TX)


def test_load_merged_while_still_arriving_is_completed(spark, scratch_dir):
    table = f"{scratch_dir}/current"
    first, all_rows = [(1, 1, 3)], [(1, 1, 3), (2, 1, 3), (1, 4, 40)]
    transactions_upsert_job(spark, table, [("2020-Q1", tx(spark, *first))])
    got = transactions_upsert_job(spark, table, [("2020-Q1", tx(spark, *all_rows))])
    assert {(r.order_id, r.prod_qty) for r in got.collect()} == {(1, 4), (2, 1)}
    got = transactions_upsert_job(spark, table, [("2020-Q1", tx(spark, *all_rows)),
                                                 ("2020-Q2", tx(spark, (3, 1, 100)))])
    assert sorted(r.order_id for r in got.collect()) == [1, 2, 3]


def test_correction_of_a_loaded_key_is_quarantined(spark, scratch_dir):
    products = spark.createDataFrame([(1, "DECO", "Vase")],
                                     "product_id long, product_type string, product_name string")
    product_load_job(spark, products, f"{scratch_dir}/p", f"{scratch_dir}/pq")
    paths = [f"{scratch_dir}/{name}" for name in ("p", "tx", "txq")]
    transaction_load_job(spark, tx(spark, (1, 1, 3)), *paths)
    for _ in range(2):
        got = transaction_load_job(spark, tx(spark, (1, 1, 3), (2, 1, 3)), *paths)
        assert sorted(r.order_id for r in got.collect()) == [1, 2]
        assert spark.read.parquet(paths[2]).count() == 0
    got = transaction_load_job(spark, tx(spark, (1, 9, 50)), *paths)
    assert sorted((r.order_id, r.prod_qty) for r in got.collect()) == [(1, 1), (2, 1)]
    assert [(r.prod_qty, r.reason) for r in spark.read.parquet(paths[2]).collect()] == [(9, "duplicate_key")]


def test_sales_tables_keep_null_and_zero_apart_and_answer_sql(spark, scratch_dir):
    products = spark.createDataFrame([(1, "DECO", "Vase"), (2, "MEUBLE", "Table")],
                                     "product_id long, product_type string, product_name string")
    day, at = dt.date(2020, 1, 1), dt.datetime(2020, 1, 2)
    rows = spark.createDataFrame([(day, 1, 5, 1, 0.0, 1, at), (day, 2, 6, 2, 3.0, 2, at),
                                  (day, 3, 7, 1, 1.0, 1, at), (day, 3, 7, 2, 0.0, 1, at)], TX)
    for _ in range(2):
        got = sales_tables_job(spark, rows, products, scratch_dir, "made_up_sales")
        assert sorted(tuple(r) for r in got.collect()) == [(5, None, 0.0), (6, 6.0, None), (7, 0.0, 1.0)]
        assert spark.sql("SELECT count(*) FROM made_up_sales.TRANSACTION").first()[0] == 4
        assert spark.sql("SELECT count(*) FROM made_up_sales.PRODUCT_NOMENCLATURE").first()[0] == 2
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/daily_revenue").collect()] == [(day, 7.0)]
