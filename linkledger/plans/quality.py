"""Data-quality reports on the sales tables and the term dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.config import scratch_path
from linkledger.operators import integrity
from linkledger.schemas import PRODUCT_NAME_WIDTH, PRODUCT_TYPE_WIDTH
from linkledger.sources.tables import read_table

TX_COLUMNS = ["date", "order_id", "client_id", "prod_id", "prod_price", "prod_qty",
              "ingested_at"]
# Columns the declared transaction table requires, in declaration order.
TX_REQUIRED = ["date", "order_id", "client_id", "prod_id", "prod_price", "prod_qty"]


def changes_with_op(changes: DataFrame, op: str) -> DataFrame:
    """Change-log rows whose operation matches ``op`` ignoring case."""
    return changes.where(F.upper("op") == op.upper())


def transaction_duplicate_keys(tx: DataFrame) -> DataFrame:
    return (tx.groupBy("order_id", "prod_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(integrity.whole_row(TX_COLUMNS)).alias("versions"),
                 F.min("ingested_at").alias("first_ingested"),
                 F.max("ingested_at").alias("last_ingested"))
            .where(F.col("rows") >= 2))


def transaction_duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return transaction_duplicate_keys(read_table(spark, root, "transactions"))


def transaction_null_violations_report(spark: SparkSession, root: str) -> DataFrame:
    tx = read_table(spark, root, "transactions").select(*TX_COLUMNS)
    return integrity.null_violations(tx, TX_REQUIRED)


def product_length_violations(products: DataFrame) -> DataFrame:
    bad = integrity.length_violations(products, {
        "product_type": PRODUCT_TYPE_WIDTH, "product_name": PRODUCT_NAME_WIDTH})
    return bad.select("product_id",
                      F.length("product_type").cast("int").alias("type_length"),
                      F.length("product_name").cast("int").alias("name_length"))


def product_length_violations_report(spark: SparkSession, root: str) -> DataFrame:
    return product_length_violations(read_table(spark, root, "product_nomenclature"))


def transaction_orphans_report(spark: SparkSession, root: str) -> DataFrame:
    tx = read_table(spark, root, "transactions").select(*TX_COLUMNS)
    products = read_table(spark, root, "product_nomenclature")
    return integrity.orphans(tx, products, "prod_id", "product_id")


def deleted_products(changes: DataFrame) -> DataFrame:
    """Products deleted at any point of the change log."""
    return changes_with_op(changes, "DELETE").select(
        F.col("product_id").alias("prod_id")).distinct()


def cascade_delete_transactions(tx: DataFrame, changes: DataFrame) -> DataFrame:
    return integrity.cascade_delete(tx, deleted_products(changes), "prod_id")


def cascade_delete_job(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write the transactions surviving the cascade as the new table at
    ``output`` (replacing it) and return the table read back."""
    tx = read_table(spark, root, "transactions").select(*TX_COLUMNS)
    changes = read_table(spark, root, "nomenclature_changes")
    cascade_delete_transactions(tx, changes).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def cascade_delete_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    return cascade_delete_job(spark, root, scratch_path(spark, "transactions-after-cascade"))


def restricted_product_updates(tx: DataFrame, changes: DataFrame) -> DataFrame:
    """Renumberings blocked by ``ON UPDATE RESTRICT``: the old id is still
    referenced by transactions."""
    updates = changes_with_op(changes, "UPDATE").select(
        "change_id", "product_id", "new_product_id")
    return integrity.restricted_updates(updates, tx, "product_id", "new_product_id",
                                        "prod_id").select(
        "change_id", "product_id", "new_product_id", "referencing_rows")


def restricted_product_updates_report(spark: SparkSession, root: str) -> DataFrame:
    return restricted_product_updates(read_table(spark, root, "transactions"),
                                      read_table(spark, root, "nomenclature_changes"))


def drug_code_duplicates(drugs: DataFrame) -> DataFrame:
    return (drugs.where(F.col("atccode").isNotNull()).groupBy("atccode")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("drug").alias("drugs"))
            .where(F.col("rows") >= 2))


def drug_code_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_code_duplicates(read_table(spark, root, "drugs"))


def transactions_exact_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    tx = read_table(spark, root, "transactions")
    return integrity.exact_copies(tx, TX_COLUMNS)


# --- reference SQL (DuckDB) ---------------------------------------------------------

TRANSACTION_DUPLICATE_KEYS_SQL = """
SELECT order_id, prod_id, count(*) AS rows,
       count(DISTINCT (date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at)) AS versions,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM transactions GROUP BY order_id, prod_id HAVING count(*) >= 2"""

TRANSACTION_NULL_VIOLATIONS_SQL = """
SELECT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at,
       concat_ws(',', CASE WHEN date IS NULL THEN 'date' END,
                 CASE WHEN order_id IS NULL THEN 'order_id' END,
                 CASE WHEN client_id IS NULL THEN 'client_id' END,
                 CASE WHEN prod_id IS NULL THEN 'prod_id' END,
                 CASE WHEN prod_price IS NULL THEN 'prod_price' END,
                 CASE WHEN prod_qty IS NULL THEN 'prod_qty' END) AS missing
FROM transactions
WHERE date IS NULL OR order_id IS NULL OR client_id IS NULL OR prod_id IS NULL
   OR prod_price IS NULL OR prod_qty IS NULL"""

PRODUCT_LENGTH_VIOLATIONS_SQL = """
SELECT product_id, CAST(length(product_type) AS INTEGER) AS type_length,
       CAST(length(product_name) AS INTEGER) AS name_length
FROM product_nomenclature WHERE length(product_type) > 10 OR length(product_name) > 64"""

TRANSACTION_ORPHANS_SQL = """
SELECT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at
FROM transactions t
WHERE NOT EXISTS (SELECT 1 FROM product_nomenclature p WHERE p.product_id = t.prod_id)"""

CASCADE_DELETE_TRANSACTIONS_SQL = """
SELECT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at
FROM transactions t
WHERE NOT EXISTS (SELECT 1 FROM nomenclature_changes c
                  WHERE upper(c.op) = 'DELETE' AND c.product_id = t.prod_id)"""

RESTRICTED_PRODUCT_UPDATES_SQL = """
SELECT c.change_id, c.product_id, c.new_product_id, count(*) AS referencing_rows
FROM nomenclature_changes c JOIN transactions t ON t.prod_id = c.product_id
WHERE upper(c.op) = 'UPDATE' AND c.new_product_id IS NOT NULL
  AND c.new_product_id <> c.product_id
GROUP BY 1, 2, 3"""

DRUG_CODE_DUPLICATES_SQL = """
SELECT atccode, count(*) AS rows, count(DISTINCT drug) AS drugs FROM drugs
WHERE atccode IS NOT NULL GROUP BY atccode HAVING count(*) >= 2"""

TRANSACTIONS_EXACT_DEDUP_SQL = """
SELECT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at,
       count(*) AS copies
FROM transactions GROUP BY ALL"""
