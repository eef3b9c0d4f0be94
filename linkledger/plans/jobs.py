"""File-to-file jobs: the mention job, the ranking job, the landing-zone job
and the JSON Lines export.

The mention job reads the dictionary and the corpora with fixed all-string
schemas, writes the dated edge list as JSON Lines under ``<output>/publication``
and the ranking job reads that folder back (with the edge schema) to write
``<output>/top_journals``. Every write replaces earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.config import ensure_checkpoint_dir, scratch_path
from linkledger.operators.publications import mention_edges, publications
from linkledger.plans.mentions import drug_links, edges_from_tables, publication_graph, top_journals
from linkledger.schemas import (
    ARTICLES, ARTICLES_STORED, CLINICAL_TRIALS, DRUGS, EDGES, TOP_JOURNALS,
)
from linkledger.sources import landing
from linkledger.sources.files import (
    read_csv, read_json_arrays, read_json_lines, write_json_lines,
)
from linkledger.sources.tables import read_table

PUBLICATION_DIR = "publication"
TOP_JOURNALS_DIR = "top_journals"


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def run_publication_graph(spark: SparkSession, drugs_path: str, trials_path: str,
                          articles_csv_path: str, articles_json_path: str,
                          output_root: str, single_file: bool = False,
                          csv_options: dict | None = None,
                          json_options: dict | None = None) -> str:
    """Read the four inputs, write the edge list, return its folder.

    ``csv_options`` / ``json_options`` pass reader options through (for
    example ``multiLine`` for CSV fields holding line breaks).
    """
    opts = csv_options or {}
    drugs = read_csv(spark, drugs_path, DRUGS, **opts)
    trials = read_csv(spark, trials_path, CLINICAL_TRIALS, **opts)
    articles = read_csv(spark, articles_csv_path, ARTICLES, **opts).unionByName(
        read_json_arrays(spark, articles_json_path, ARTICLES, **(json_options or {})))
    edges = publication_graph(mention_edges(drugs, publications(trials, articles)))
    path = _out(output_root, PUBLICATION_DIR)
    write_json_lines(edges, path, single_file)
    return path


def run_top_journals(spark: SparkSession, output_root: str,
                     single_file: bool = False) -> str:
    """Rank journals from the written edge list and write the winners."""
    edges = read_json_lines(spark, _out(output_root, PUBLICATION_DIR), EDGES)
    path = _out(output_root, TOP_JOURNALS_DIR)
    write_json_lines(top_journals(edges), path, single_file)
    return path


def run_mention_job(spark: SparkSession, drugs_path: str, trials_path: str,
                    articles_csv_path: str, articles_json_path: str,
                    output_root: str, single_file: bool = False,
                    csv_options: dict | None = None,
                    json_options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """The whole job: edges, then ranking; returns both outputs as read back."""
    run_publication_graph(spark, drugs_path, trials_path, articles_csv_path,
                          articles_json_path, output_root, single_file, csv_options,
                          json_options)
    run_top_journals(spark, output_root, single_file)
    return (read_json_lines(spark, _out(output_root, PUBLICATION_DIR), EDGES),
            read_json_lines(spark, _out(output_root, TOP_JOURNALS_DIR), TOP_JOURNALS))


# --- landing zone ------------------------------------------------------------------

TRIAL_FILE = landing.TRIAL_FILE
ARTICLE_FILE = landing.ARTICLE_FILE


def landed_publications(spark: SparkSession, landing_root: str) -> tuple[DataFrame, DataFrame]:
    """Records of the landed files as (kind, id, title, date, journal), and
    the names of JSON files that could not be parsed."""
    csv = landing.read_landed_csv(spark, landing_root)
    parsed = landing.read_landed_json(spark, landing_root)
    records = csv.unionByName(landing.json_records(parsed).drop("position"))
    pubs = (records.withColumn("kind", landing.file_kind())
            .where(F.col("kind").isNotNull())
            .select("kind", "id", "title", "date", "journal"))
    return pubs, landing.invalid_files(parsed)


def landing_mention_job(spark: SparkSession, drugs: DataFrame, lines: DataFrame,
                        landing_root: str, output_root: str,
                        single_file: bool = False) -> DataFrame:
    """Materialise the landed files, parse them with the fixed schemas, write
    the edge list to ``<output>/publication`` and the unparseable file names
    to ``<output>/invalid_files``; returns the edges as read back."""
    landing.materialise(lines, landing_root)
    pubs, invalid = landed_publications(spark, landing_root)
    write_json_lines(invalid, _out(output_root, "invalid_files"), single_file=True)
    edges = publication_graph(mention_edges(drugs, pubs))
    path = _out(output_root, PUBLICATION_DIR)
    write_json_lines(edges, path, single_file)
    return read_json_lines(spark, path, EDGES)


def landing_files_mention_job_report(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "landing-job")
    return landing_mention_job(spark, read_table(spark, root, "drugs"),
                               read_table(spark, root, "landing_lines"),
                               f"{base}/landing", f"{base}/output")


def landing_csv_scan_report(spark: SparkSession, root: str) -> DataFrame:
    return landing.parse_csv_lines(read_table(spark, root, "landing_lines"))


def landing_json_scan_job(spark: SparkSession, lines: DataFrame, invalid_output: str
                          ) -> DataFrame:
    """Records of the landed JSON files; the names of files that are not
    valid JSON are written to ``invalid_output`` (replacing it) rather than
    failing the job or yielding null rows."""
    parsed = landing.parse_json_documents(landing.json_documents(lines)).checkpoint()
    write_json_lines(landing.invalid_files(parsed), invalid_output, single_file=True)
    return landing.json_records(parsed)


def landing_json_scan_report(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return landing_json_scan_job(spark, read_table(spark, root, "landing_lines"),
                                 scratch_path(spark, "invalid-json-files"))


def article_sources_union(lines: DataFrame) -> DataFrame:
    """Article records of landed CSV and JSON files, duplicates kept."""
    is_article = F.col("file_name").rlike(ARTICLE_FILE)
    csv = (landing.parse_csv_lines(lines.where(is_article))
           .select("id", "title", "date", "journal", F.lit("csv").alias("source")))
    js = (landing.parse_json_files(lines.where(is_article))
          .select("id", "title", "date", "journal", F.lit("json").alias("source")))
    return csv.unionByName(js)


def article_sources_union_report(spark: SparkSession, root: str) -> DataFrame:
    return article_sources_union(read_table(spark, root, "landing_lines"))


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: kind, number of lines, records parsed, and whether it
    was set aside as an invalid JSON document."""
    is_csv, is_json = (F.col("file_name").endswith(end) for end in (".csv", ".json"))
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & ~landing.is_blank("line")).alias("body"))
    parsed = landing.parse_json_documents(landing.json_documents(lines)).select(
        "file_name", F.col("records").isNull().alias("invalid"),
        F.coalesce(F.size("records"), F.lit(0)).alias("objects"))
    return files.join(parsed, "file_name", "left").select(
        "file_name", F.when(is_csv, "csv").when(is_json, "json").otherwise("other").alias("kind"),
        "lines", F.when(is_csv, F.col("body")).when(is_json, F.greatest("objects", F.lit(0)))
        .otherwise(0).cast("long").alias("records"),
        F.coalesce("invalid", F.lit(False)).alias("invalid"))


def landing_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Audit of first deliveries and of files that suppliers sent again."""
    first, resent = (landing_file_audit(read_table(spark, root, name)).select(
        F.lit(delivery).alias("delivery"), "*")
        for name, delivery in (("landing_lines", "first"), ("landing_resends", "resend")))
    return first.unionByName(resent)


# --- JSON Lines export ------------------------------------------------------------------

def export_json_lines(spark: SparkSession, df: DataFrame, path: str,
                      single_file: bool = False) -> DataFrame:
    """Write ``df`` as JSON Lines and read it back with its own schema."""
    write_json_lines(df, path, single_file)
    return read_json_lines(spark, path, df.schema)


def drug_link_graph_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the links of every drug as JSON documents and read them back."""
    return export_json_lines(spark, drug_links(edges_from_tables(spark, root, keep=("id",))),
                             scratch_path(spark, "drug-links"))


def publication_json_export_report(spark: SparkSession, root: str) -> DataFrame:
    articles = read_table(spark, root, "articles").select(
        *[f.name for f in ARTICLES_STORED.fields])
    return export_json_lines(spark, articles, scratch_path(spark, "articles-json"))



# --- reference SQL (DuckDB) --------------------------------------------------------

PUBLICATION_JSON_EXPORT_SQL = """
SELECT id, title, date, journal, source_file FROM articles"""
