"""Sales reports over the transaction table and the product catalogue.

Amounts are ``prod_price * prod_qty``; a null price adds nothing and a sum over
only null prices stays null (Spark's ``sum`` already behaves so). Periods are
inclusive on both ends and filter the bare ``date`` column, so the predicate
reaches the Parquet scan and prunes date partitions of a partitioned table.

Joins with the catalogue run after a partial aggregation of the transactions
by the join key, so hot products (best-sellers present in every order) are
collapsed map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions.money import line_amount, revenue
from linkledger.functions.sketches import approx_distinct
from linkledger.operators.as_of import valid_at
from linkledger.operators.changelog import product_history
from linkledger.operators.ranking import rank_top_k
from linkledger.sources.tables import read_table

PERIOD_START = dt.date(2020, 1, 1)
PERIOD_END = dt.date(2020, 12, 31)
FURNITURE = "MEUBLE"
DECORATION = "DECO"
# Default load time for reproducing a past report (a wall-clock time, as the
# load times are stored: without time zone).
AS_OF_CUTOFF = "2021-01-05 00:00:00"
# Rank accuracy of percentile sketches: a returned value lies within
# 1/QUANTILE_ACCURACY of the asked rank.
QUANTILE_ACCURACY = 10_000


def in_period(df: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return df.where(F.col("date").between(F.lit(start), F.lit(end)))


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, root, "transactions"),
            read_table(spark, root, "product_nomenclature"))


# --- daily revenue ---------------------------------------------------------------

def daily_revenue(tx: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Revenue per day with at least one row in the period, in date order."""
    return (in_period(tx, start, end).groupBy("date")
            .agg(revenue().alias("ventes")).orderBy("date"))


def daily_revenue_report(spark: SparkSession, root: str,
                         start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return daily_revenue(read_table(spark, root, "transactions"), start, end)


def cumulative_daily_revenue(tx: DataFrame, start=PERIOD_START,
                             end=PERIOD_END) -> DataFrame:
    """Daily revenue with its running total (null days count as 0).

    The running window sees one row per day of the period, so its single
    partition is bounded by the period length, not by the data.
    """
    daily = in_period(tx, start, end).groupBy("date").agg(revenue().alias("ventes"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "cumulative", F.sum(F.coalesce("ventes", F.lit(0.0))).over(w))


def cumulative_daily_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_daily_revenue(read_table(spark, root, "transactions"))


def revenue_as_of(tx: DataFrame, cutoff=AS_OF_CUTOFF, start=PERIOD_START,
                  end=PERIOD_END) -> DataFrame:
    """Daily revenue as known at ``cutoff``: rows loaded at or before it."""
    cutoff = F.lit(str(cutoff)).cast("timestamp_ntz")
    known = in_period(tx, start, end).where(F.col("ingested_at") <= cutoff)
    return known.groupBy("date").agg(revenue().alias("ventes"),
                                     F.count(F.lit(1)).alias("rows"))


def revenue_as_of_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue_as_of(read_table(spark, root, "transactions"))


def late_arrivals(tx: DataFrame, late_days: int = 2) -> DataFrame:
    """Per order day: rows, rows loaded ``late_days`` or more days later, the
    largest delay and the revenue carried by late rows."""
    delay = F.datediff(F.to_date("ingested_at"), F.col("date"))
    late = delay >= late_days
    return tx.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.sum(F.when(late, line_amount())).alias("late_ventes"))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_table(spark, root, "transactions"))


def daily_distinct_clients(tx: DataFrame, start=PERIOD_START,
                           end=PERIOD_END) -> DataFrame:
    return in_period(tx, start, end).groupBy("date").agg(
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("order_id").alias("orders"))


def daily_distinct_clients_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_distinct_clients(read_table(spark, root, "transactions"))


def approx_daily_distinct_clients(tx: DataFrame) -> DataFrame:
    """Sketch-based distinct client count per day over the whole history."""
    return tx.groupBy("date").agg(approx_distinct("client_id").alias("clients_estimate"))


def approx_daily_distinct_clients_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct_clients(read_table(spark, root, "transactions"))


# --- orders ------------------------------------------------------------------------

def order_totals(tx: DataFrame) -> DataFrame:
    """One row per order: smallest client, first day, lines, items, value."""
    return tx.groupBy("order_id").agg(
        F.min("client_id").alias("client_id"),
        F.min("date").alias("date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("prod_qty").cast("long").alias("items"),
        revenue().alias("total"))


def order_totals_report(spark: SparkSession, root: str) -> DataFrame:
    return order_totals(read_table(spark, root, "transactions"))


def approx_order_value_quantiles(tx: DataFrame, start=PERIOD_START, end=PERIOD_END,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of order value per month.

    Orders are dated by their first day, so the period applies after the
    per-order aggregation.
    """
    orders = in_period(order_totals(tx), start, end).where(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.95], accuracy)
    return (orders.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95")))


def approx_order_value_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_value_quantiles(read_table(spark, root, "transactions"))


def basket_product_pairs(tx: DataFrame, min_orders: int = 10) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    A-priori pruning: a pair can only be frequent when both products are, so
    each product's order count is taken first (a two-level aggregate) and
    baskets keep only frequent products. Each basket is then gathered as a
    sorted list and its pairs generated from the list (no self-join); pair
    counts are combined map-side before the final shuffle.
    """
    lines = tx.select("order_id", "prod_id")
    frequent = (lines.groupBy("prod_id").agg(F.count_distinct("order_id").alias("n"))
                .where(F.col("n") >= min_orders).select("prod_id"))
    baskets = (lines.join(frequent, "prod_id", "left_semi")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("prod_id")).alias("b"))
               .where(F.size("b") >= 2))
    firsts = baskets.select("b", F.posexplode("b").alias("i", "prod_a"))
    pairs = firsts.select("prod_a", F.explode(
        F.slice("b", F.col("i") + 2, F.size("b"))).alias("prod_b"))
    return (pairs.groupBy("prod_a", "prod_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def basket_product_pairs_report(spark: SparkSession, root: str,
                                min_orders: int = 10) -> DataFrame:
    return basket_product_pairs(read_table(spark, root, "transactions"), min_orders)


def client_cohort_retention(tx: DataFrame) -> DataFrame:
    """Of the clients who first bought in a month, how many bought again in
    each later month. A client is reduced to its set of months first, which
    the calendar bounds however often it buys."""
    months = (tx.where(F.col("client_id").isNotNull()).groupBy("client_id")
              .agg(F.collect_set(F.trunc("date", "month")).alias("months")))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    after = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("clients"))
    whole = F.max("clients").over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_clients", whole)
            .withColumn("retention", F.col("clients") / F.col("cohort_clients")))


def client_cohort_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return client_cohort_retention(read_table(spark, root, "transactions"))


# --- catalogue joins -----------------------------------------------------------------

def client_product_amounts(tx: DataFrame, products: DataFrame, start=PERIOD_START,
                           end=PERIOD_END, categories: list[str] | None = None) -> DataFrame:
    """(client_id, product_type, amount, lines) for the period, pre-aggregated
    per (client, product) before the catalogue join; rows without a product
    or a client are dropped, categories compare exactly."""
    lines = (in_period(tx, start, end).where(F.col("client_id").isNotNull())
             .groupBy("client_id", "prod_id")
             .agg(revenue().alias("amount"), F.count(F.lit(1)).alias("lines")))
    cat = products.select(F.col("product_id").alias("prod_id"), "product_type")
    if categories is not None:
        cat = cat.where(F.col("product_type").isin(categories))
    return lines.join(cat, "prod_id", "inner").drop("prod_id")


def category_client_revenue(tx: DataFrame, products: DataFrame, category=FURNITURE,
                            start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return (client_product_amounts(tx, products, start, end, [category])
            .groupBy("client_id").agg(F.sum("amount").alias("ventes")))


def category_client_revenue_report(spark: SparkSession, root: str,
                                   category=FURNITURE) -> DataFrame:
    tx, products = _tables(spark, root)
    return category_client_revenue(tx, products, category)


def client_category_revenue(tx: DataFrame, products: DataFrame, start=PERIOD_START,
                            end=PERIOD_END) -> DataFrame:
    """Furniture and decoration spend per client, as one pivot.

    Categories are filtered before pivoting, so clients buying neither are
    absent; a missing category is null while purchases worth nothing are 0.
    """
    amounts = client_product_amounts(tx, products, start, end, [FURNITURE, DECORATION])
    return pivot_sums(amounts, "client_id", "product_type", "amount", {
        FURNITURE: "ventes_meuble", DECORATION: "ventes_deco"})


def revenue_by_category_at_sale(tx: DataFrame, history: DataFrame, start=PERIOD_START,
                                end=PERIOD_END) -> DataFrame:
    """Daily revenue and rows by the category that each product had at the start
    of the day of sale, null for products not in the catalogue then.

    ``history`` holds the product versions with their validity. Sales are summed
    per product and day first, so a best-seller brings one row a day.
    """
    sold = (in_period(tx, start, end).groupBy("date", F.col("prod_id").alias("product_id"))
            .agg(revenue().alias("amount"), F.count(F.lit(1)).alias("n"))
            .withColumn("day", F.col("date").cast("timestamp_ntz")))
    return (valid_at(sold, history, "product_id", "day", ["product_type"])
            .groupBy("date", "product_type")
            .agg(F.sum("amount").alias("ventes"), F.sum("n").alias("rows")))


def revenue_by_category_at_sale_report(spark: SparkSession, root: str) -> DataFrame:
    tx, products = _tables(spark, root)
    history = product_history(products, read_table(spark, root, "nomenclature_changes"))
    return revenue_by_category_at_sale(tx, history)


def pivot_sums(df: DataFrame, key: str, pivot_col: str, value: str,
               columns: dict[str, str]) -> DataFrame:
    """Pivot with known values: one sum column per pivot value.

    Written as conditional sums in a single aggregation (one shuffle; a
    ``pivot`` would first group by key and value). A value absent for a key
    gives null, while rows worth nothing give 0.
    """
    return df.groupBy(key).agg(*[
        F.sum(F.when(F.col(pivot_col) == v, F.col(value))).alias(name)
        for v, name in columns.items()])


def client_category_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return client_category_revenue(*_tables(spark, root))


def furniture_decor_totals(tx: DataFrame, products: DataFrame, start=PERIOD_START,
                           end=PERIOD_END) -> DataFrame:
    """Per client: furniture and decoration sums and line counts, in one pass.

    The counts tell a client without rows in a category (null sum, 0 lines)
    from one whose rows are all unpriced (null sum, some lines).
    """
    amounts = client_product_amounts(tx, products, start, end, [FURNITURE, DECORATION])

    def part(category: str, col: str) -> F.Column:
        return F.sum(F.when(F.col("product_type") == category, F.col(col)))

    return amounts.groupBy("client_id").agg(
        part(FURNITURE, "amount").alias("ventes_meuble"),
        part(DECORATION, "amount").alias("ventes_deco"),
        F.coalesce(part(FURNITURE, "lines"), F.lit(0)).alias("meuble_lines"),
        F.coalesce(part(DECORATION, "lines"), F.lit(0)).alias("deco_lines"))


def furniture_decor_merge(totals: DataFrame, keep: str) -> DataFrame:
    """The left merge (``keep="meuble"``: furniture buyers with their
    decoration total, if any) or the right merge (``keep="deco"``)."""
    side = "meuble_lines" if keep == "meuble" else "deco_lines"
    return totals.where(F.col(side) > 0).select("client_id", "ventes_meuble", "ventes_deco")


def furniture_decor_left_merge_report(spark: SparkSession, root: str) -> DataFrame:
    return furniture_decor_merge(furniture_decor_totals(*_tables(spark, root)), "meuble")


def furniture_decor_right_merge_report(spark: SparkSession, root: str) -> DataFrame:
    return furniture_decor_merge(furniture_decor_totals(*_tables(spark, root)), "deco")


def client_category_share(tx: DataFrame, products: DataFrame, start=PERIOD_START,
                          end=PERIOD_END) -> DataFrame:
    both = client_category_revenue(tx, products, start, end)
    m = F.coalesce("ventes_meuble", F.lit(0.0))
    d = F.coalesce("ventes_deco", F.lit(0.0))
    return both.select("client_id",
                       F.when(m + d != 0, m / (m + d)).alias("share_meuble"))


def client_category_share_report(spark: SparkSession, root: str) -> DataFrame:
    return client_category_share(*_tables(spark, root))


def revenue_by_category_day(tx: DataFrame, products: DataFrame, start=PERIOD_START,
                            end=PERIOD_END) -> DataFrame:
    """Daily revenue per product type as stored ('DECO' and 'Deco' differ)."""
    per_product = (in_period(tx, start, end).groupBy("date", "prod_id")
                   .agg(revenue().alias("amount")))
    cat = products.select(F.col("product_id").alias("prod_id"), "product_type")
    return (per_product.join(cat, "prod_id", "inner")
            .groupBy("date", "product_type").agg(F.sum("amount").alias("ventes")))


def revenue_by_category_day_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_category_day(*_tables(spark, root))


def monthly_category_rollup(tx: DataFrame, products: DataFrame, start=PERIOD_START,
                            end=PERIOD_END) -> DataFrame:
    """Revenue by (month, type) with month subtotals and a grand total.

    ``rollup`` produces all three levels in one aggregation; ``grouping_id``
    tells a subtotal apart from a genuinely null key. An empty period still
    has its grand total, of no lines.
    """
    per_product = (in_period(tx, start, end)
                   .groupBy(F.trunc("date", "month").alias("month"), "prod_id")
                   .agg(revenue().alias("amount"), F.count(F.lit(1)).alias("n")))
    cat = products.select(F.col("product_id").alias("prod_id"), "product_type")
    joined = per_product.join(cat, "prod_id", "inner")
    rolled = joined.rollup("month", "product_type").agg(
        F.sum("amount").alias("ventes"), F.sum("n").cast("long").alias("lines"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "month")
             .otherwise("all"))
    none = tx.sparkSession.range(1).selectExpr(
        "'all' AS level", "date(null) AS month", "string(null) AS product_type",
        "double(null) AS ventes", "0L AS lines")
    keys = ["level", "month", "product_type"]
    return (rolled.select(level.alias("level"), *keys[1:], "ventes", "lines").unionByName(none)
            .groupBy(*keys).agg(F.sum("ventes").alias("ventes"), F.sum("lines").alias("lines")))


def monthly_category_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    return monthly_category_rollup(*_tables(spark, root))


def product_sales_summary(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product id, with catalogue details where the product exists."""
    sales = tx.groupBy("prod_id").agg(
        F.sum("prod_qty").cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        revenue().alias("ventes"))
    cat = products.select(F.col("product_id").alias("prod_id"), "product_type",
                          "product_name")
    return sales.join(cat, "prod_id", "left").select(
        "prod_id", "product_type", "product_name", "units", "orders", "ventes")


def product_sales_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return product_sales_summary(*_tables(spark, root))


def client_revenue_top_k(tx: DataFrame, k: int = 20, start=PERIOD_START,
                         end=PERIOD_END) -> DataFrame:
    """Clients ranked by revenue (nulls last, gaps after ties), ranks <= k."""
    per_client = (in_period(tx, start, end).where(F.col("client_id").isNotNull())
                  .groupBy("client_id").agg(revenue().alias("ventes")))
    return rank_top_k(per_client, "ventes", k).select(
        "client_id", "ventes", F.col("rank").cast("int").alias("rank"))


def client_revenue_top_k_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return client_revenue_top_k(read_table(spark, root, "transactions"), k)


# --- reference SQL (DuckDB) -----------------------------------------------------
# Each statement states a report's result over the raw tables, for tests.

SQL_PERIOD = "date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"
SQL_LINES = f"""
lines AS (
  SELECT t.client_id, p.product_type, t.prod_price * t.prod_qty AS amount
  FROM transactions t JOIN product_nomenclature p ON t.prod_id = p.product_id
  WHERE t.{SQL_PERIOD} AND t.client_id IS NOT NULL)"""

DAILY_REVENUE_SQL = f"""
SELECT date, sum(prod_price * prod_qty) AS ventes FROM transactions
WHERE {SQL_PERIOD} GROUP BY date ORDER BY date"""

CUMULATIVE_DAILY_REVENUE_SQL = f"""
SELECT date, ventes, sum(coalesce(ventes, 0)) OVER (ORDER BY date) AS cumulative
FROM (SELECT date, sum(prod_price * prod_qty) AS ventes FROM transactions
      WHERE {SQL_PERIOD} GROUP BY date)"""

REVENUE_AS_OF_SQL = f"""
SELECT date, sum(prod_price * prod_qty) AS ventes, count(*) AS rows FROM transactions
WHERE {SQL_PERIOD} AND ingested_at <= TIMESTAMP '2021-01-05 00:00:00' GROUP BY date"""

LATE_ARRIVALS_SQL = """
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - date >= 2) AS late_rows,
       CAST(max(CAST(ingested_at AS DATE) - date) AS INTEGER) AS max_delay_days,
       sum(prod_price * prod_qty) FILTER (WHERE CAST(ingested_at AS DATE) - date >= 2) AS late_ventes
FROM transactions GROUP BY date"""

DAILY_DISTINCT_CLIENTS_SQL = f"""
SELECT date, count(DISTINCT client_id) AS clients, count(DISTINCT order_id) AS orders
FROM transactions WHERE {SQL_PERIOD} GROUP BY date"""

ORDER_TOTALS_SQL = """
SELECT order_id, min(client_id) AS client_id, min(date) AS date, count(*) AS lines,
       CAST(sum(prod_qty) AS BIGINT) AS items, sum(prod_price * prod_qty) AS total
FROM transactions GROUP BY order_id"""

BASKET_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, prod_id FROM transactions)
SELECT x.prod_id AS prod_a, y.prod_id AS prod_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.prod_id < y.prod_id
GROUP BY 1, 2 HAVING count(*) >= 10"""

CATEGORY_CLIENT_REVENUE_SQL = "WITH" + SQL_LINES + """
SELECT client_id, sum(amount) AS ventes FROM lines WHERE product_type = 'MEUBLE'
GROUP BY client_id"""

CLIENT_CATEGORY_REVENUE_SQL = "WITH" + SQL_LINES + """
SELECT client_id, sum(amount) FILTER (WHERE product_type = 'MEUBLE') AS ventes_meuble,
       sum(amount) FILTER (WHERE product_type = 'DECO') AS ventes_deco
FROM lines WHERE product_type IN ('MEUBLE', 'DECO') GROUP BY client_id"""

FURNITURE_DECOR_LEFT_MERGE_SQL = "WITH" + SQL_LINES + """,
m AS (SELECT client_id, sum(amount) AS v FROM lines WHERE product_type = 'MEUBLE' GROUP BY 1),
d AS (SELECT client_id, sum(amount) AS v FROM lines WHERE product_type = 'DECO' GROUP BY 1)
SELECT m.client_id, m.v AS ventes_meuble, d.v AS ventes_deco
FROM m LEFT JOIN d ON m.client_id = d.client_id"""

FURNITURE_DECOR_RIGHT_MERGE_SQL = "WITH" + SQL_LINES + """,
m AS (SELECT client_id, sum(amount) AS v FROM lines WHERE product_type = 'MEUBLE' GROUP BY 1),
d AS (SELECT client_id, sum(amount) AS v FROM lines WHERE product_type = 'DECO' GROUP BY 1)
SELECT d.client_id, m.v AS ventes_meuble, d.v AS ventes_deco
FROM m RIGHT JOIN d ON m.client_id = d.client_id"""

CLIENT_CATEGORY_SHARE_SQL = "WITH" + SQL_LINES + """,
s AS (SELECT client_id,
        coalesce(sum(amount) FILTER (WHERE product_type = 'MEUBLE'), 0) AS m,
        coalesce(sum(amount) FILTER (WHERE product_type = 'DECO'), 0) AS d
      FROM lines WHERE product_type IN ('MEUBLE', 'DECO') GROUP BY client_id)
SELECT client_id, CASE WHEN m + d <> 0 THEN m / (m + d) END AS share_meuble FROM s"""

REVENUE_BY_CATEGORY_DAY_SQL = f"""
SELECT t.date, p.product_type, sum(t.prod_price * t.prod_qty) AS ventes
FROM transactions t JOIN product_nomenclature p ON t.prod_id = p.product_id
WHERE t.{SQL_PERIOD} GROUP BY 1, 2"""

MONTHLY_CATEGORY_ROLLUP_SQL = f"""
WITH l AS (
  SELECT CAST(date_trunc('month', t.date) AS DATE) AS month, p.product_type,
         t.prod_price * t.prod_qty AS amount
  FROM transactions t JOIN product_nomenclature p ON t.prod_id = p.product_id
  WHERE t.{SQL_PERIOD})
SELECT 'detail' AS level, month, product_type, sum(amount) AS ventes, count(*) AS lines
FROM l GROUP BY month, product_type
UNION ALL
SELECT 'month', month, NULL, sum(amount), count(*) FROM l GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, sum(amount), count(*) FROM l"""

PRODUCT_SALES_SUMMARY_SQL = """
SELECT s.prod_id, p.product_type, p.product_name, s.units, s.orders, s.ventes
FROM (SELECT prod_id, CAST(sum(prod_qty) AS BIGINT) AS units,
             count(DISTINCT order_id) AS orders, sum(prod_price * prod_qty) AS ventes
      FROM transactions GROUP BY prod_id) s
LEFT JOIN product_nomenclature p ON s.prod_id = p.product_id"""

CLIENT_REVENUE_TOP_K_SQL = f"""
SELECT * FROM (
  SELECT client_id, ventes,
         CAST(rank() OVER (ORDER BY ventes DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT client_id, sum(prod_price * prod_qty) AS ventes FROM transactions
        WHERE {SQL_PERIOD} AND client_id IS NOT NULL GROUP BY client_id))
WHERE rank <= 20"""

CLIENT_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT client_id, date_trunc('month', date) AS month FROM transactions
           WHERE client_id IS NOT NULL),
f AS (SELECT client_id, min(month) AS cohort FROM m GROUP BY client_id),
n AS (SELECT cohort, count(*) AS cohort_clients FROM f GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, date_diff('month', cohort, month) AS months_after,
       count(*) AS clients, cohort_clients, count(*) / cohort_clients AS retention
FROM m JOIN f USING (client_id) JOIN n USING (cohort)
GROUP BY cohort, month, cohort_clients"""
