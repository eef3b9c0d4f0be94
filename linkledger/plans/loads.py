"""Loading jobs: typed tables with quarantine, change-log merges, upserts and
partitioned exports. Each job writes to paths it is given and returns what a
reader of the target would see."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from linkledger.config import ensure_checkpoint_dir, scratch_path
from linkledger.operators import changelog
from linkledger.operators.catalogue_replay import replay_with_references
from linkledger.operators.integrity import cascade_delete
from linkledger.operators.keyed_merge import merge_loads, merge_steps, read_merged, resume
from linkledger.operators.merging import full_merge_as_union
from linkledger.plans.quality import TX_COLUMNS, TX_REQUIRED
from linkledger.plans.sales import (
    DECORATION, FURNITURE, PERIOD_END, PERIOD_START, category_client_revenue, daily_revenue,
)
from linkledger.schemas import (
    PRODUCT_NAME_WIDTH, PRODUCT_TYPE_WIDTH, PRODUCTS, TRANSACTIONS,
)
from linkledger.sources.tables import (
    append_rows, commit_version, ensure_table, last_commit, read_current, read_table,
    register_table,
)

LOADED_TX = StructType([f for f in TRANSACTIONS.fields if f.name != "ingested_at"])
PRODUCT_QUARANTINE = StructType(PRODUCTS.fields + [StructField("reason", StringType())])
LOAD_IMPACT = "load_day date, new_lines long, corrected_lines long, ventes_change double"
TX_QUARANTINE = StructType(TRANSACTIONS.fields + [StructField("reason", StringType())])


# --- product catalogue load ------------------------------------------------------

def product_rejection() -> F.Column:
    """First declared constraint a catalogue row breaks, or null."""
    return (F.when(F.col("product_id").isNull(), "null_product_id")
            .when(F.col("product_type").isNull(), "null_product_type")
            .when(F.col("product_name").isNull(), "null_product_name")
            .when(F.length("product_type") > PRODUCT_TYPE_WIDTH, "product_type_too_long")
            .when(F.length("product_name") > PRODUCT_NAME_WIDTH, "product_name_too_long"))


def product_load_job(spark: SparkSession, products: DataFrame, table: str,
                     quarantine: str) -> DataFrame:
    """Load valid catalogue rows into the typed table at ``table``.

    Rows breaking NOT NULL or a width go to ``quarantine`` with the reason;
    rows whose key is already in the table are skipped (a rerun adds nothing
    to either table) and quarantined as ``duplicate_key`` when their values
    differ, as are differing rows sharing an id within the batch. Identical
    repeated rows load once.
    """
    ensure_checkpoint_dir(spark)
    current = ensure_table(spark, table, PRODUCTS)
    ensure_table(spark, quarantine, PRODUCT_QUARANTINE)
    checked = products.select(*[f.name for f in PRODUCTS.fields]).withColumn(
        "reason", product_rejection())
    valid = checked.where(F.col("reason").isNull()).drop("reason").distinct()
    # Two different rows for one id in the same batch: neither is loaded.
    repeated = (valid.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("product_id"))
    in_batch = (valid.join(repeated, "product_id", "left_semi")
                .withColumn("reason", F.lit("duplicate_key")))
    valid = valid.join(repeated, "product_id", "left_anti")
    fresh = valid.join(current.select("product_id"), "product_id", "left_anti")
    clashing = (valid.join(current, ["product_id", "product_type", "product_name"],
                           "left_anti")
                .join(current.select("product_id"), "product_id", "left_semi")
                .withColumn("reason", F.lit("duplicate_key"))
                .unionByName(in_batch))
    known = spark.read.schema(PRODUCT_QUARANTINE).parquet(quarantine)
    rejected = (checked.where(F.col("reason").isNotNull()).unionByName(clashing)
                .exceptAll(known))
    # Decide both sets before writing, so the appends cannot change them.
    fresh = fresh.checkpoint()
    rejected = rejected.checkpoint()
    append_rows(fresh, table, PRODUCTS)
    append_rows(rejected, quarantine, PRODUCT_QUARANTINE)
    return spark.read.schema(PRODUCTS).parquet(table)


def product_load_report(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "product-load")
    return product_load_job(spark, read_table(spark, root, "product_nomenclature"),
                            f"{base}/products", f"{base}/quarantine")


# --- transaction load ---------------------------------------------------------------

def earliest_unique_versions(tx: DataFrame) -> DataFrame:
    """Per (order_id, prod_id), the row with the earliest ``ingested_at``;
    identical rows count once, and a key whose earliest time holds several
    distinct rows is dropped. Two aggregations, no window: a hot key is
    combined map-side."""
    payload = ["date", "client_id", "prod_price", "prod_qty"]
    per_time = (tx.groupBy("order_id", "prod_id", "ingested_at")
                .agg(F.count_distinct(F.struct(*payload)).alias("versions"),
                     F.first(F.struct(*payload)).alias("row")))
    first = (per_time.groupBy("order_id", "prod_id")
             .agg(F.min(F.struct("ingested_at", "versions", "row")).alias("e")))
    return first.where(F.col("e.versions") == 1).select(
        "e.row.date", "order_id", "e.row.client_id", "prod_id", "e.row.prod_price",
        "e.row.prod_qty", "e.ingested_at")


def transaction_load_job(spark: SparkSession, tx: DataFrame, products_table: str,
                         table: str, quarantine: str) -> DataFrame:
    """Load transactions enforcing NOT NULL, the (order_id, prod_id) key and
    the product foreign key (against the loaded product table).

    Every input row is tagged once (loaded, or rejected as ``null``,
    ``orphan`` or ``duplicate_key``) and the tagged rows are checkpointed, so
    the input is read and decided in a single pass; both writes then come
    from the checkpoint. A row whose key an earlier run loaded is rejected as
    ``duplicate_key`` unless it equals the loaded row, so a rerun adds nothing
    and a later correction is found in the quarantine.
    """
    ensure_checkpoint_dir(spark)
    current = ensure_table(spark, table, LOADED_TX)
    ensure_table(spark, quarantine, TX_QUARANTINE)
    products = (spark.read.schema(PRODUCTS).parquet(products_table)
                .select(F.col("product_id").alias("prod_id"),
                        F.lit(True).alias("_known")))
    non_null = F.lit(True)
    for c in TX_REQUIRED:
        non_null = non_null & F.col(c).isNotNull()
    tagged = (tx.select(*TX_COLUMNS).join(products, "prod_id", "left")
              .withColumn("reason", F.when(~non_null, "null")
                          .when(F.col("_known").isNull(), "orphan"))
              .drop("_known"))
    winners = earliest_unique_versions(tagged.where(F.col("reason").isNull())
                                       .select(*TX_COLUMNS))
    won = winners.select("order_id", "prod_id", "ingested_at", F.lit(True).alias("_won"))
    decided = (tagged.join(won, ["order_id", "prod_id", "ingested_at"], "left")
               .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                           .when(F.col("_won").isNull(), "duplicate_key"))
               .select(*TX_COLUMNS, "reason")
               .checkpoint())
    accepted = decided.where(F.col("reason").isNull()).select(*TX_COLUMNS).distinct()
    key = ["order_id", "prod_id"]
    loaded = current.select(*key, F.struct(*LOADED_TX.names).alias("_row"))
    against = accepted.join(loaded, key, "left").checkpoint()
    fresh = against.where(F.col("_row").isNull())
    late = (against.where(F.col("_row") != F.struct(*LOADED_TX.names))
            .select(*TX_COLUMNS, F.lit("duplicate_key").alias("reason")))
    rejected = decided.where(F.col("reason").isNotNull()).unionByName(late)
    known = spark.read.schema(TX_QUARANTINE).parquet(quarantine)
    append_rows(fresh, table, LOADED_TX)
    # Multiset difference: rows quarantined by an earlier run are not added
    # again, while repeated rows of this input are all kept the first time.
    append_rows(rejected.exceptAll(known), quarantine, TX_QUARANTINE)
    return spark.read.schema(LOADED_TX).parquet(table)


def transaction_load_report(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "transaction-load")
    product_load_job(spark, read_table(spark, root, "product_nomenclature"),
                     f"{base}/products", f"{base}/product_quarantine")
    return transaction_load_job(spark, read_table(spark, root, "transactions"),
                                f"{base}/products", f"{base}/transactions",
                                f"{base}/quarantine")


# --- both sales tables --------------------------------------------------------------

def sales_tables_job(spark: SparkSession, tx: DataFrame, products: DataFrame, base: str,
                     database: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Load both typed tables under ``base``, make them addressable in SQL as
    ``<database>.PRODUCT_NOMENCLATURE`` and ``<database>.TRANSACTION``, and
    report from them: daily revenue of the period to ``<base>/daily_revenue``,
    and each client's furniture and decoration totals as the result.

    A total is null where the client has no row of that category, and 0 where
    its purchases are worth nothing. A rerun with the same input adds nothing.
    """
    paths = {name: f"{base}/{name}" for name in ("PRODUCT_NOMENCLATURE", "TRANSACTION")}
    product_load_job(spark, products, paths["PRODUCT_NOMENCLATURE"], f"{base}/product_quarantine")
    transaction_load_job(spark, tx, paths["PRODUCT_NOMENCLATURE"], paths["TRANSACTION"],
                         f"{base}/transaction_quarantine")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, path in paths.items():
        register_table(spark, f"{database}.{name}", path)
        spark.catalog.refreshTable(f"{database}.{name}")
    catalogue, sold = (spark.table(f"{database}.{name}") for name in paths)
    daily_revenue(sold, start, end).write.mode("overwrite").parquet(f"{base}/daily_revenue")

    def totals(category: str, name: str) -> DataFrame:
        # Kept, so that both merges see the same sums to the last digit.
        return (category_client_revenue(sold, catalogue, category, start, end)
                .withColumnRenamed("ventes", name).checkpoint())

    return full_merge_as_union(totals(FURNITURE, "ventes_meuble"), totals(DECORATION, "ventes_deco"),
                               "client_id", "ventes_meuble", "ventes_deco")


def sales_tables_report(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "sales_tables")
    database = base.rsplit("/", 1)[-1].replace("-", "_")
    return sales_tables_job(spark, read_table(spark, root, "transactions"),
                            read_table(spark, root, "product_nomenclature"), base, database)


# --- catalogue change log -----------------------------------------------------------

def nomenclature_merge_job(spark: SparkSession, catalogue: str, changes: DataFrame,
                           seed: DataFrame | None = None) -> DataFrame:
    """Upsert the change log into the versioned catalogue at ``catalogue``.

    Only changes after the last applied (changed_at, change_id) are replayed;
    with nothing new the table is left as it is. ``seed`` gives the starting
    rows the first time the catalogue is created.
    """
    state = read_current(spark, catalogue)
    marker = last_commit(spark, catalogue)
    if state is None:
        state = seed.select("product_id", "product_type", "product_name")
    if marker is not None and marker["last_changed_at"] is not None:
        seen = F.lit(marker["last_changed_at"]).cast("timestamp_ntz")
        after = ((F.col("changed_at") > seen)
                 | ((F.col("changed_at") == seen)
                    & (F.col("change_id") > F.lit(marker["last_change_id"]))))
        changes = changes.where(after)
    last = (changes.agg(F.max(F.struct("changed_at", "change_id")).alias("m"))
            .select(F.date_format("m.changed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at"),
                    F.col("m.change_id").alias("id"))
            .first())
    if last["at"] is None:
        if marker is None:
            commit_version(spark, catalogue, state,
                           {"last_changed_at": None, "last_change_id": None})
        return read_current(spark, catalogue)
    merged = changelog.apply_changes(state, changes)
    commit_version(spark, catalogue, merged, {"last_changed_at": last["at"],
                                              "last_change_id": last["id"]})
    return read_current(spark, catalogue)


def nomenclature_merge_report(spark: SparkSession, root: str) -> DataFrame:
    return nomenclature_merge_job(spark, scratch_path(spark, "catalogue"),
                                  read_table(spark, root, "nomenclature_changes"),
                                  seed=read_table(spark, root, "product_nomenclature"))


def product_history_scd2_report(spark: SparkSession, root: str) -> DataFrame:
    return changelog.product_history(read_table(spark, root, "product_nomenclature"),
                                     read_table(spark, root, "nomenclature_changes"))


# --- catalogue changes under the foreign key ------------------------------------------

def catalogue_constraints_job(spark: SparkSession, products: DataFrame, tx: DataFrame,
                              changes: DataFrame, catalogue: str, transactions: str,
                              outcomes: str) -> DataFrame:
    """Apply a change log to both sales tables under their foreign key:
    renumbering a product is restricted while transactions name it, and deleting
    one deletes its transactions.

    Writes the products and the transactions left after the last change to
    ``catalogue`` and ``transactions``, and what became of each change to
    ``outcomes``, which is returned: ``applied``, or refused as ``absent``,
    ``invalid``, ``duplicate`` or ``restricted``, and the transactions removed.
    """
    references = (tx.groupBy(F.col("prod_id").alias("product_id"))
                  .agg(F.count(F.lit(1)).alias("refs")))
    replayed = replay_with_references(products, references, changes)
    base = scratch_path(spark, "replayed")
    replayed.write.parquet(base)
    replayed = spark.read.schema(replayed.schema).parquet(base)
    (replayed.where("change_id is null").select(*PRODUCTS.names)
     .write.mode("overwrite").parquet(catalogue))
    found = replayed.where("change_id is not null")
    removed = found.where("removed_rows > 0").select(F.col("product_id").alias("prod_id"))
    cascade_delete(tx, removed, "prod_id").write.mode("overwrite").parquet(transactions)
    (found.select("change_id", "outcome", "removed_rows")
     .write.mode("overwrite").parquet(outcomes))
    return spark.read.parquet(outcomes)


def catalogue_constraints_report(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "constraints")
    products = product_load_job(spark, read_table(spark, root, "product_nomenclature"),
                                f"{base}/products", f"{base}/product_quarantine")
    tx = transaction_load_job(spark, read_table(spark, root, "transactions"), f"{base}/products",
                              f"{base}/transactions", f"{base}/quarantine")
    return catalogue_constraints_job(spark, products, tx, read_table(spark, root, "nomenclature_changes"),
                                     f"{base}/products_after", f"{base}/transactions_after",
                                     f"{base}/outcomes")


# --- transaction upsert -------------------------------------------------------------

def latest_versions(tx: DataFrame) -> DataFrame:
    """Per (order_id, prod_id) the current row: latest ``ingested_at``, then
    larger ``prod_qty``, then larger ``prod_price`` (nulls lowest); remaining
    ties go to the later ``date``, then the larger ``client_id``, so reruns
    pick the same row. One aggregation with a struct maximum, combined
    map-side."""
    best = F.max(F.struct("ingested_at", "prod_qty", "prod_price", "date", "client_id"))
    return tx.groupBy("order_id", "prod_id").agg(best.alias("w")).select(
        "w.date", "order_id", "w.client_id", "prod_id", "w.prod_price", "w.prod_qty",
        "w.ingested_at")


CURRENT_KEY = ["order_id", "prod_id"]
CURRENT_ORDER = ["ingested_at", "prod_qty", "prod_price", "date", "client_id"]


def transactions_upsert_job(spark: SparkSession, target: str,
                            loads: list[tuple[str, DataFrame]],
                            loads_per_commit: int = 1) -> DataFrame:
    """Merge ``loads`` (load id, rows) in order into the table at ``target``, which
    holds the current row of each key; see ``latest_versions`` for the choice.

    A merge writes only the rows that it makes current. A later run starts with the
    last load merged, so a load that was still arriving is completed, a stopped run
    resumes, and a repeated one changes nothing.
    ``loads_per_commit`` > 1 merges that many pending loads at once (for catching
    up after an outage) with the same final table.
    """
    marker = resume(spark, target)
    pending = [(i, rows) for i, rows in loads if marker is None or i >= marker["load"]]
    for start in range(0, len(pending), max(1, loads_per_commit)):
        chunk = [rows.select(*TX_COLUMNS, F.lit(i).alias("load"))
                 for i, rows in pending[start:start + max(1, loads_per_commit)]]
        marker = merge_loads(spark, target, reduce(DataFrame.unionByName, chunk), CURRENT_KEY,
                             CURRENT_ORDER, marker)
    return read_merged(spark, target, TRANSACTIONS)


def transaction_load_impact_job(spark: SparkSession, target: str, tx: DataFrame,
                                days_per_commit: int = 400) -> DataFrame:
    """Merge each day's load into the current table at ``target`` and report what
    it did: ``load_day, new_lines, corrected_lines, ventes_change``.

    A load is what arrived on one calendar day. Lines are corrected when their
    price or quantity changes; a null price counts as 0 in the revenue. Days still
    to be merged are merged ``days_per_commit`` at a time and reported one by one.
    Running again with the same rows changes neither table nor report.
    """
    day = F.date_format("ingested_at", "yyyy-MM-dd")
    marker = resume(spark, target)
    days = [r[0] for r in tx.select(day).distinct().orderBy(1).collect()
            if marker is None or r[0] >= marker["load"]]
    for start in range(0, len(days), days_per_commit):
        chunk = days[start:start + days_per_commit]
        rows = tx.select(*TX_COLUMNS, day.alias("load")).where(F.col("load").between(chunk[0], chunk[-1]))
        marker = merge_loads(spark, target, rows, CURRENT_KEY, CURRENT_ORDER, marker)
    steps = merge_steps(spark, target)
    if steps is None:
        return spark.createDataFrame([], LOAD_IMPACT)
    differs = ~(F.col("before.prod_price").eqNullSafe(F.col("after.prod_price"))
                & F.col("before.prod_qty").eqNullSafe(F.col("after.prod_qty")))
    worth = lambda row: F.coalesce(F.col(f"{row}.prod_price") * F.col(f"{row}.prod_qty"), F.lit(0.0))
    return steps.groupBy(F.to_date("load").alias("load_day")).agg(
        F.count_if(F.col("before").isNull()).alias("new_lines"),
        F.count_if(F.col("before").isNotNull() & differs).alias("corrected_lines"),
        F.sum(worth("after") - worth("before")).alias("ventes_change"))


def transaction_load_impact_report(spark: SparkSession, root: str) -> DataFrame:
    return transaction_load_impact_job(spark, scratch_path(spark, "transactions-by-load"),
                                       read_table(spark, root, "transactions"))


def loads_by_quarter(tx: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split a transaction feed into quarterly loads by ``ingested_at``."""
    year, quarter = F.year("ingested_at"), F.quarter("ingested_at")
    found = tx.select(year.alias("y"), quarter.alias("q")).distinct().orderBy("y", "q").collect()
    return [(f"{y}-Q{q}", tx.where((year == y) & (quarter == q))) for y, q in found if y is not None]


def transactions_upsert_report(spark: SparkSession, root: str) -> DataFrame:
    tx = read_table(spark, root, "transactions")
    return transactions_upsert_job(spark, scratch_path(spark, "transactions-current"),
                                   loads_by_quarter(tx))


# --- partitioned export --------------------------------------------------------------

def export_by_date(tx: DataFrame, path: str, partitions: int | None = None,
                   max_records_per_file: int = 0) -> None:
    """Write transactions as Parquet partitioned by ``date`` (replacing any
    earlier output).

    Rows are range-partitioned on (date, order_id, prod_id) into
    ``partitions`` writer tasks (default: the session's shuffle partitions),
    so tasks carry equal shares of rows: a heavy day is split over several
    tasks and light days share one, which keeps file sizes even.
    ``max_records_per_file`` caps file size further when set.
    """
    n = partitions or int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (tx.repartitionByRange(n, "date", "order_id", "prod_id")
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("date").parquet(path))


def read_exported(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read the export back with the table schema; a period filter on
    ``date`` prunes to that period's partition folders."""
    df = spark.read.schema(TRANSACTIONS).parquet(path).select(*TX_COLUMNS)
    if start is not None:
        df = df.where(F.col("date").between(F.lit(start), F.lit(end)))
    return df


def transactions_partitioned_export_report(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "transactions-by-date")
    export_by_date(read_table(spark, root, "transactions").select(*TX_COLUMNS), path)
    return read_exported(spark, path)


# --- reference SQL (DuckDB) ----------------------------------------------------------

PRODUCT_LOAD_SQL = """
SELECT product_id, product_type, product_name FROM product_nomenclature
WHERE product_id IS NOT NULL AND product_type IS NOT NULL AND product_name IS NOT NULL
  AND length(product_type) <= 10 AND length(product_name) <= 64"""

TRANSACTION_LOAD_SQL = """
WITH prod AS (""" + PRODUCT_LOAD_SQL + """),
e AS (SELECT DISTINCT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at
      FROM transactions
      WHERE date IS NOT NULL AND order_id IS NOT NULL AND client_id IS NOT NULL
        AND prod_id IS NOT NULL AND prod_price IS NOT NULL AND prod_qty IS NOT NULL
        AND prod_id IN (SELECT product_id FROM prod)),
f AS (SELECT order_id, prod_id, min(ingested_at) AS t0 FROM e GROUP BY ALL),
w AS (SELECT e.* FROM e JOIN f ON e.order_id = f.order_id AND e.prod_id = f.prod_id
      AND e.ingested_at = f.t0),
k AS (SELECT order_id, prod_id FROM w GROUP BY ALL HAVING count(*) = 1)
SELECT w.date, w.order_id, w.client_id, w.prod_id, w.prod_price, w.prod_qty
FROM w JOIN k ON w.order_id = k.order_id AND w.prod_id = k.prod_id"""

SALES_TABLES_SQL = "WITH t AS (" + TRANSACTION_LOAD_SQL + "), p AS (" + PRODUCT_LOAD_SQL + """)
SELECT client_id, sum(prod_price * prod_qty) FILTER (product_type = 'MEUBLE') AS ventes_meuble,
       sum(prod_price * prod_qty) FILTER (product_type = 'DECO') AS ventes_deco
FROM t JOIN p ON t.prod_id = p.product_id
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31' AND product_type IN ('MEUBLE', 'DECO')
GROUP BY client_id"""

TRANSACTIONS_UPSERT_SQL = """
SELECT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, prod_id
         ORDER BY ingested_at DESC, prod_qty DESC, prod_price DESC NULLS LAST,
                  date DESC, client_id DESC NULLS LAST) AS rn
  FROM transactions) WHERE rn = 1"""

TRANSACTION_LOAD_IMPACT_SQL = """
WITH v AS (SELECT order_id, prod_id, CAST(ingested_at AS DATE) AS load_day, prod_price, prod_qty,
           row_number() OVER (PARTITION BY order_id, prod_id, CAST(ingested_at AS DATE)
                              ORDER BY ingested_at DESC, prod_qty DESC, prod_price DESC NULLS LAST) AS rn
           FROM transactions),
s AS (SELECT *, coalesce(prod_price * prod_qty, 0) AS worth, lag(load_day) OVER k AS known,
             lag(prod_price) OVER k AS old_price, lag(prod_qty) OVER k AS old_qty,
             coalesce(lag(prod_price * prod_qty) OVER k, 0) AS old_worth
      FROM v WHERE rn = 1 WINDOW k AS (PARTITION BY order_id, prod_id ORDER BY load_day))
SELECT load_day, count(*) FILTER (known IS NULL) AS new_lines,
       count(*) FILTER (known IS NOT NULL AND (old_price IS DISTINCT FROM prod_price
                                               OR old_qty IS DISTINCT FROM prod_qty)) AS corrected_lines,
       sum(worth - old_worth) AS ventes_change
FROM s GROUP BY load_day"""

TRANSACTIONS_PARTITIONED_EXPORT_SQL = """
SELECT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at
FROM transactions"""
