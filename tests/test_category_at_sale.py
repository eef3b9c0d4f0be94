"""Revenue by the category that was valid on the day of sale."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from linkledger.operators import changelog
from linkledger.operators.changelog import product_history
from linkledger.plans import sales
from linkledger.sources.tables import read_table
from linkledger.schemas import PRODUCT_HISTORY

PRODUCTS = "product_id long, product_type string, product_name string"
CHANGES = ("change_id long, changed_at timestamp_ntz, op string, product_id long, new_product_id long, "
           "new_product_type string, new_product_name string")
TX = "date date, order_id long, client_id long, prod_id long, prod_price double, prod_qty int"


def test_a_recategorised_product_splits_its_revenue(spark):
    # Made-up sales of a product that changes category at noon and midnight, then goes.
    day = lambda d: dt.date(2020, 3, d)
    products = spark.createDataFrame([(1, "DECO", "Vase")], PRODUCTS)
    changes = spark.createDataFrame(
        [(1, dt.datetime(2020, 3, 2, 12), "UPDATE", 1, None, "MEUBLE", None),
         (2, dt.datetime(2020, 3, 4), "UPDATE", 1, 1, "LINGE", None),
         (3, dt.datetime(2020, 3, 5, 1), "DELETE", 1, None, None, None)], CHANGES)
    tx = spark.createDataFrame([(day(d), d, 1, 1, 2.0, d) for d in range(1, 7)]
                               + [(day(1), 9, 1, 1, None, 1), (day(1), 9, 1, 7, None, 1)], TX)
    got = sales.revenue_by_category_at_sale(tx, product_history(products, changes))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (day(1), "DECO", 2.0, 2), (day(1), None, None, 1), (day(2), "DECO", 4.0, 1), (day(3), "MEUBLE", 6.0, 1),
        (day(4), "LINGE", 8.0, 1), (day(5), "LINGE", 10.0, 1), (day(6), None, 12.0, 1)], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_sale_is_counted_under_its_version(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    versions = defaultdict(list)
    for r in product_history(read_table(spark, root, "product_nomenclature"),
                             read_table(spark, root, "nomenclature_changes")).collect():
        versions[r.product_id].append(r)
    expected = defaultdict(int)
    for r in read_table(spark, root, "transactions").where("year(date) = 2020").collect():
        at = dt.datetime.combine(r.date, dt.time())
        valid = [v.product_type for v in versions[r.prod_id] if (v.valid_from is None or v.valid_from <= at)
                 and (v.valid_to is None or v.valid_to > at)]
        assert len(valid) <= 1
        expected[r.date, valid[0] if valid else None] += 1
    got = sales.revenue_by_category_at_sale_report(spark, root).collect()
    assert {(r.date, r.product_type): r.rows for r in got} == expected


def test_many_changed_products_are_replayed_in_few_calls(spark, monkeypatch):
    # Made-up catalogue of 300 products, each changed once on its own.
    products = spark.range(300).selectExpr("id product_id", "'A' product_type", "'n' product_name")
    changes = spark.range(300).selectExpr(
        "id change_id", "timestamp_ntz'2020-01-01 00:00:00' changed_at", "'UPDATE' op", "id product_id",
        "bigint(null) new_product_id", "'B' new_product_type", "string(null) new_product_name")
    assert product_history(products, changes).count() == 600

    def one_row_a_call(rows):
        return rows.head(1).assign(valid_from=None, valid_to=None, is_current=True)[list(PRODUCT_HISTORY.names)]
    monkeypatch.setattr(changelog, "replay_changes", one_row_a_call)
    calls = product_history(products, changes).count()
    assert calls <= int(spark.conf.get("spark.sql.shuffle.partitions"))
