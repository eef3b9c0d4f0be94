"""Streaming mention jobs: publications or landed files arriving as files,
matched against a static dictionary and appended to an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkledger.operators.matching import profile_terms
from linkledger.operators.publications import mention_edges, publications
from linkledger.plans.mentions import publication_graph
from linkledger.schemas import ARTICLES_STORED, CLINICAL_TRIALS_STORED
from linkledger.sources import landing
from linkledger.sources.tables import ensure_dir
from linkledger.streaming.files import file_stream


def edge_stream(drugs: DataFrame, pubs: DataFrame) -> DataFrame:
    """Edges of a publication stream against the static dictionary. The
    dictionary is profiled (and its broadcast decided) once, up front."""
    profile = profile_terms(drugs, "drug")
    return publication_graph(mention_edges(drugs, pubs, profile=profile))


def append_edges(edges: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append to a Parquet file sink; its commit log makes every input file
    contribute exactly once across stops and restarts."""
    return (edges.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).option("path", output)
            .trigger(availableNow=True).start())


def run_publication_stream(spark: SparkSession, drugs: DataFrame, trials_source: str,
                           articles_source: str, output: str, checkpoint: str,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Process the trial and article files available now; call again after
    more files land (or after a stop) to continue from the checkpoint."""
    trials = file_stream(spark, files_per_batch).schema(CLINICAL_TRIALS_STORED).parquet(trials_source)
    articles = file_stream(spark, files_per_batch).schema(ARTICLES_STORED).parquet(articles_source)
    return append_edges(edge_stream(drugs, publications(trials, articles)), output,
                        checkpoint)


def landed_file_stream(spark: SparkSession, csv_dir: str, json_dir: str,
                       files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of newly landed CSV and JSON files as (file_name, kind, id,
    title, date, journal), plus the stream of invalid JSON file paths. The
    watched folders are created when missing."""
    ensure_dir(spark, csv_dir)
    ensure_dir(spark, json_dir)
    files = (file_stream(spark, files_per_batch).options(**landing.LINES)
             .option("recursiveFileLookup", True).text(csv_dir)
             .withColumn("file_name", F.col("_metadata.file_path")))
    csv = (landing.without_header(files).where(~landing.is_blank("line"))
           .select("file_name", landing.csv_records().alias("r")).select("file_name", "r.*"))
    docs = (file_stream(spark, files_per_batch).option("recursiveFileLookup", True)
            .text(json_dir, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("value").alias("text")))
    parsed = landing.parse_json_documents(docs)
    records = csv.unionByName(landing.json_records(parsed).drop("position"))
    pubs = records.withColumn("kind", landing.file_kind()).where(F.col("kind").isNotNull())
    return pubs, landing.invalid_files(parsed)


def run_landing_stream(spark: SparkSession, drugs: DataFrame, csv_dir: str,
                       json_dir: str, output: str, invalid_output: str,
                       checkpoint: str) -> list[StreamingQuery]:
    """Two queries: edges of every landed file, and names of invalid files."""
    pubs, invalid = landed_file_stream(spark, csv_dir, json_dir)
    edges_q = append_edges(edge_stream(drugs, pubs.select(
        "kind", "id", "title", "date", "journal")), output, f"{checkpoint}/edges")
    invalid_q = (invalid.writeStream.outputMode("append").format("parquet")
                 .option("checkpointLocation", f"{checkpoint}/invalid")
                 .option("path", invalid_output).trigger(availableNow=True).start())
    return [edges_q, invalid_q]
