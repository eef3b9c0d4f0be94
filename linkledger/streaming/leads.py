"""Which journals lead by distinct drugs mentioned, kept current as a stream.

Publications arrive in any order. All that matters of them is the first day on
which each journal mentioned each drug, so the stream keeps just those pairs: a
batch adds the pairs that are new or have become earlier. Leads are derived from
the pairs, whose number follows drugs and journals, not publications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions.dates import parse_pub_date
from linkledger.operators.matching import profile_terms
from linkledger.operators.publications import mention_edges, publications
from linkledger.schemas import ARTICLES_STORED, CLINICAL_TRIALS_STORED
from linkledger.sources.tables import commit_version, path_exists, read_current
from linkledger.streaming.files import file_stream

PAIRS = "journal string, drug string, day date, batch_id long"


def first_mentions(edges: DataFrame) -> DataFrame:
    """The first day of each journal and drug; edges without a real date don't count."""
    return (edges.select("journal", "drug", parse_pub_date("date")[0].alias("day"))
            .where("day is not null").groupBy("journal", "drug").agg(F.min("day").alias("day")))


def journal_leads(first: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a journal had mentioned the most drugs:
    ``journal, lead_from, lead_to, drugs_count``.

    ``first`` holds one row per journal and drug with the ``day`` of the first
    mention. Counts never fall, so the largest count up to a day is a running
    maximum, and a journal leads from reaching it until a day on which it is
    exceeded. ``lead_to`` is that day, null if there is none; ``drugs_count`` is the
    count at the start.
    """
    by_day = Window.partitionBy("journal").orderBy("day")
    counts = (first.groupBy("journal", "day").agg(F.count(F.lit(1)).alias("added"))
              .withColumn("count", F.sum("added").over(by_day)))
    # One row per day with news: the calendar bounds what meets in one task here.
    best = counts.groupBy("day").agg(F.max("count").alias("count"))
    best = best.withColumn("most", F.max("count").over(Window.orderBy("day")))
    rises = best.groupBy("most").agg(F.min("day").alias("since"))
    rises = rises.withColumn("exceeded", F.lead("since").over(Window.orderBy("most")))
    leading = counts.join(best.select("day", F.col("most").alias("count")), ["day", "count"]).join(
        rises.select(F.col("most").alias("count"), "exceeded"), "count")
    starts = ~F.lag("exceeded").over(by_day).eqNullSafe(F.col("day"))
    return (leading.withColumn("starts", starts.cast("int"))
            .withColumn("run", F.sum("starts").over(by_day))
            .groupBy("journal", "run")
            .agg(F.min("day").alias("lead_from"), F.max_by("exceeded", "day").alias("lead_to"),
                 F.min("count").alias("drugs_count"))
            .select("journal", "lead_from", "lead_to", "drugs_count"))


def _known(spark: SparkSession, pairs: str, before: int | None = None) -> DataFrame:
    known = (spark.read.schema(PAIRS).parquet(pairs) if path_exists(spark, pairs)
             else spark.createDataFrame([], PAIRS))
    if before is not None:
        known = known.where(F.col("batch_id") < before)
    return known.groupBy("journal", "drug").agg(F.min("day").alias("day"))


def run_journal_lead_stream(spark: SparkSession, drugs: DataFrame, trials_source: str,
                            articles_source: str, table: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Process the publication files available now and return the leads.

    Call again after more files land, or after a stop: files are taken from the
    checkpoint on, and a batch that runs twice replaces its own pairs. Neither the
    order of arrival nor repeated rows change the result.
    """
    profile = profile_terms(drugs, "drug")
    pairs = f"{table.rstrip('/')}/first_mentions"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = first_mentions(mention_edges(drugs, batch, profile=profile))
        known = _known(session, pairs, batch_id).withColumnRenamed("day", "known_day")
        (found.join(known, ["journal", "drug"], "left")
         .where("known_day is null or day < known_day").drop("known_day")
         .write.mode("overwrite").parquet(f"{pairs}/batch_id={batch_id}"))
        commit_version(session, table, journal_leads(_known(session, pairs)), {"batch_id": batch_id})

    def landed(schema, path: str) -> DataFrame:
        return file_stream(spark, files_per_batch).schema(schema).parquet(path)

    pubs = publications(landed(CLINICAL_TRIALS_STORED, trials_source),
                        landed(ARTICLES_STORED, articles_source))
    (pubs.writeStream.foreachBatch(merge)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    leads = read_current(spark, table)
    return journal_leads(_known(spark, pairs)) if leads is None else leads
