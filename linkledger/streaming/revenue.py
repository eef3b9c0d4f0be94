"""Streaming revenue monitors over a transaction feed arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkledger.functions.money import revenue
from linkledger.schemas import TRANSACTIONS
from linkledger.sources.tables import read_current
from linkledger.streaming.sinks import add_batches


def transaction_stream(spark: SparkSession, source: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Transaction files read as a stream, oldest file first."""
    return (spark.readStream.schema(TRANSACTIONS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def daily_revenue_updates(tx: DataFrame) -> DataFrame:
    """Revenue and row count per order day of a batch of rows; merged
    additively, late rows update their own day whenever they arrive."""
    return tx.groupBy("date").agg(revenue().alias("ventes"),
                                  F.count(F.lit(1)).alias("rows"))


def hourly_ingest_updates(tx: DataFrame, late_days: int = 2) -> DataFrame:
    """Rows, late rows and revenue per one-hour window of arrival time, for a
    batch of rows. Windows are aligned on the stored wall-clock load time;
    merged additively, so nothing is dropped and no watermark is needed."""
    late = F.col("date") <= F.date_sub(F.to_date("ingested_at"), late_days)
    return (tx.groupBy(F.window("ingested_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 revenue().alias("ventes"))
            .select(F.col("window.start").alias("window_start"), "rows", "late_rows",
                    "ventes"))


def finalised_daily_revenue(tx: DataFrame, allowance: str = "3 days") -> DataFrame:
    """Daily revenue emitted once per day, after the watermark on the order
    day passes the day plus ``allowance``; rows for a day that is already
    final are dropped by Spark's watermark."""
    timed = tx.withColumn("day_start", F.col("date").cast("timestamp"))
    return (timed.withWatermark("day_start", allowance)
            .groupBy("day_start")
            .agg(revenue().alias("ventes"), F.count(F.lit(1)).alias("rows"))
            .select(F.to_date("day_start").alias("date"), "ventes", "rows"))


def _current_or_empty(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """The merged table, or an empty one when no batch has been merged yet."""
    current = read_current(spark, table)
    return spark.createDataFrame([], ddl) if current is None else current


def run_additive(stream: DataFrame, aggregate, keys: list[str], table: str,
                 checkpoint: str, sums: tuple[str, ...], counts: tuple[str, ...]
                 ) -> StreamingQuery:
    """Process everything available; each micro-batch is aggregated as a
    batch query (adaptive execution applies) and added into ``table``."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(add_batches(table, keys, aggregate, sums, counts))
            .trigger(availableNow=True).start())


def run_daily_revenue_stream(spark: SparkSession, source: str, table: str,
                             checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    query = run_additive(transaction_stream(spark, source, files_per_batch),
                         daily_revenue_updates, ["date"], table, checkpoint,
                         ("ventes",), ("rows",))
    query.awaitTermination()
    return _current_or_empty(spark, table, "date date, ventes double, rows bigint")


def run_hourly_ingest_stream(spark: SparkSession, source: str, table: str,
                             checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    query = run_additive(transaction_stream(spark, source, files_per_batch),
                         hourly_ingest_updates, ["window_start"], table, checkpoint,
                         ("ventes",), ("rows", "late_rows"))
    query.awaitTermination()
    return _current_or_empty(
        spark, table, "window_start timestamp_ntz, rows bigint, late_rows bigint, ventes double")


def run_finalised_daily_revenue(spark: SparkSession, source: str, output: str,
                                checkpoint: str, allowance: str = "3 days",
                                files_per_batch: int = 1,
                                state_partitions: int | None = None) -> DataFrame:
    """Append finalised days to a Parquet file sink (exactly-once). The
    watermark keeps the state to the days still open.

    The number of state partitions is fixed by the session's shuffle
    partitions when the query first runs and kept in its checkpoint;
    ``state_partitions`` sets it for this run only (the session setting is
    restored afterwards).
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = (finalised_daily_revenue(transaction_stream(spark, source, files_per_batch),
                                         allowance)
                 .writeStream.outputMode("append").format("parquet")
                 .option("checkpointLocation", checkpoint).option("path", output)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(key, previous)
    return spark.read.parquet(output)
