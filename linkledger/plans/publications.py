"""Shaping and validating the publication inputs (trials and articles)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.config import scratch_path
from linkledger.functions.dates import parse_pub_date
from linkledger.functions.text import canonical_spelling, clean_journal, is_blank
from linkledger.operators import integrity
from linkledger.operators.publications import (
    REQUIRED, complete_rows, publications, source_flags,
)
from linkledger.plans.mentions import (
    SQL_PUBLICATIONS, sql_clean_journal, sql_pub_date, sql_pub_format,
)
from linkledger.sources.tables import path_exists, read_table

STORED = ("source_file",)


def missing_text(column: str) -> Column:
    """Whether a text is null, empty or only white space."""
    return F.col(column).isNull() | is_blank(column)


def _stored_publications(spark: SparkSession, root: str) -> DataFrame:
    """kind, id, title, date, journal, source_file for both tables."""
    return publications(read_table(spark, root, "clinical_trials"),
                        read_table(spark, root, "articles"), STORED)


def conform_publications(pubs: DataFrame) -> DataFrame:
    """One shape with yes/no source flags; values unchanged, rows kept."""
    return pubs.select("id", "title", "date", "journal", *source_flags())


def conform_publications_report(spark: SparkSession, root: str) -> DataFrame:
    return conform_publications(_stored_publications(spark, root))


def complete_publications_report(spark: SparkSession, root: str) -> DataFrame:
    return complete_rows(_stored_publications(spark, root), REQUIRED).select(
        "id", "title", "date", "journal", "kind")


def fill_gaps(pubs: DataFrame) -> DataFrame:
    """Complete rows from their partners: rows of the same kind with the same
    id, or with the same title and date.

    A missing (null or blank) value is filled when the partners hold exactly
    one distinct value for it. Only values of the input decide. Complete rows
    pass without a join.
    """
    columns = ("id", "title", "date", "journal")
    known = pubs.select("kind", *[F.when(~missing_text(c), F.col(c)).alias(c) for c in columns])

    def partners(keys: tuple[str, ...], prefix: str) -> DataFrame:
        rest = [c for c in columns if c not in keys]
        return (known.dropna(subset=list(keys)).groupBy("kind", *keys)
                .agg(*[f(c).alias(f"{prefix}_{name}_{c}") for c in rest
                       for name, f in (("low", F.min), ("high", F.max))]))

    def only(low: Column, high: Column) -> Column:
        return F.when(low == high, low)

    gap = missing_text("id") | missing_text("title") | missing_text("date") | missing_text("journal")
    whole = pubs.select("kind", *columns)
    joined = (whole.where(gap).join(partners(("id",), "i"), ["kind", "id"], "left")
              .join(partners(("title", "date"), "t"), ["kind", "title", "date"], "left"))
    found = {
        "id": only(F.col("t_low_id"), F.col("t_high_id")),
        "title": only(F.col("i_low_title"), F.col("i_high_title")),
        "date": only(F.col("i_low_date"), F.col("i_high_date")),
        "journal": only(F.least("i_low_journal", "t_low_journal"),
                        F.greatest("i_high_journal", "t_high_journal")),
    }
    filled = joined.select("kind", *[F.when(missing_text(c), F.coalesce(found[c], F.col(c)))
                                     .otherwise(F.col(c)).alias(c) for c in columns])
    return whole.where(~gap).union(filled)


def publication_gap_fill_report(spark: SparkSession, root: str) -> DataFrame:
    return fill_gaps(_stored_publications(spark, root))


def journal_clean_map(pubs: DataFrame) -> DataFrame:
    """Every raw journal spelling, its cleaned form and how many rows hold it."""
    return (pubs.where(F.col("journal").isNotNull())
            .groupBy(F.col("journal").alias("journal_raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("journal_raw", clean_journal("journal_raw").alias("journal_clean"),
                    "rows"))


def journal_clean_map_report(spark: SparkSession, root: str) -> DataFrame:
    return journal_clean_map(_stored_publications(spark, root))


def journal_spelling_variants(pubs: DataFrame) -> DataFrame:
    """Canonical journal forms reached by two or more cleaned spellings.

    Rows are first counted per raw spelling (map-side), so the canonical
    grouping only sees one row per spelling.
    """
    per_raw = (pubs.where(F.col("journal").isNotNull())
               .groupBy("journal").agg(F.count(F.lit(1)).alias("n")))
    cleaned = per_raw.select(clean_journal("journal").alias("spelling"), "n")
    return (cleaned.groupBy(canonical_spelling("spelling").alias("canonical"))
            .agg(F.count_distinct("spelling").alias("spellings"),
                 F.sum("n").cast("long").alias("rows"))
            .where(F.col("spellings") >= 2))


def journal_spelling_variants_report(spark: SparkSession, root: str) -> DataFrame:
    return journal_spelling_variants(_stored_publications(spark, root))


def publication_null_violations_report(spark: SparkSession, root: str) -> DataFrame:
    pubs = _stored_publications(spark, root)
    return integrity.null_violations(pubs, list(REQUIRED)).select(
        "kind", "id", "title", "date", "journal", "source_file", "missing")


def publication_id_conflicts(pubs: DataFrame) -> DataFrame:
    """Ids held by several rows of one table, with their distinct versions."""
    return integrity.duplicate_keys(
        pubs.where(F.col("id").isNotNull()), ["kind", "id"],
        ["title", "date", "journal", "source_file"])


def publication_id_conflicts_report(spark: SparkSession, root: str) -> DataFrame:
    return publication_id_conflicts(_stored_publications(spark, root))


def publication_date_normalize(pubs: DataFrame) -> DataFrame:
    day, label = parse_pub_date("date")
    return pubs.select("kind", "id", "date", day.alias("pub_date"),
                       label.alias("format"))


def publication_date_normalize_report(spark: SparkSession, root: str) -> DataFrame:
    return publication_date_normalize(_stored_publications(spark, root))


def quarantine_reason():
    """The first failed check of a publication row, or null when it passes."""
    day, _ = parse_pub_date("date")
    return (F.when(F.col("id").isNull(), "null_id")
            .when(F.col("title").isNull(), "null_title")
            .when(F.col("date").isNull(), "null_date")
            .when(F.col("journal").isNull(), "null_journal")
            .when(is_blank("title"), "blank_title")
            .when(day.isNull(), "bad_date"))


def publication_quarantine_job(pubs: DataFrame, output: str) -> tuple[str, str]:
    """Split publications into a clean table and a quarantine with reasons.

    One pass over the input: rows are written once, partitioned by outcome,
    so ``<output>/outcome=clean`` and ``<output>/outcome=quarantine`` are the
    two tables (earlier output is replaced). Returns their paths.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    (pubs.withColumn("reason", quarantine_reason()).withColumn("outcome", outcome)
     .write.mode("overwrite").partitionBy("outcome").parquet(output))
    return f"{output}/outcome=clean", f"{output}/outcome=quarantine"


def publication_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    _, quarantine = publication_quarantine_job(
        _stored_publications(spark, root), scratch_path(spark, "publication-quarantine"))
    if not path_exists(spark, quarantine):
        return spark.createDataFrame(
            [], "kind string, id string, source_file string, reason string")
    return spark.read.parquet(quarantine).select("kind", "id", "source_file", "reason")


def publications_exact_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    pubs = _stored_publications(spark, root)
    return integrity.exact_copies(
        pubs, ["kind", "id", "title", "date", "journal", "source_file"])


# --- reference SQL (DuckDB) ------------------------------------------------------

CONFORM_PUBLICATIONS_SQL = "WITH" + SQL_PUBLICATIONS + """
SELECT id, title, date, journal, CASE WHEN kind = 'trial' THEN 'yes' ELSE 'no' END,
       CASE WHEN kind = 'trial' THEN 'no' ELSE 'yes' END FROM pubs"""

COMPLETE_PUBLICATIONS_SQL = "WITH" + SQL_PUBLICATIONS + """
SELECT id, title, date, journal, kind FROM pubs
WHERE id IS NOT NULL AND title IS NOT NULL AND date IS NOT NULL AND journal IS NOT NULL"""

JOURNAL_CLEAN_MAP_SQL = "WITH" + SQL_PUBLICATIONS + """
SELECT journal AS journal_raw, """ + sql_clean_journal("journal") + """ AS journal_clean,
       count(*) AS rows
FROM pubs WHERE journal IS NOT NULL GROUP BY journal"""

JOURNAL_SPELLING_VARIANTS_SQL = "WITH" + SQL_PUBLICATIONS + """,
c AS (SELECT """ + sql_clean_journal("journal") + """ AS spelling FROM pubs
      WHERE journal IS NOT NULL)
SELECT trim(regexp_replace(lower(spelling), '\\s+', ' ', 'g'), ' ') AS canonical,
       count(DISTINCT spelling) AS spellings, count(*) AS rows
FROM c GROUP BY 1 HAVING count(DISTINCT spelling) >= 2"""

PUBLICATION_NULL_VIOLATIONS_SQL = "WITH" + SQL_PUBLICATIONS + """
SELECT kind, id, title, date, journal, source_file,
       concat_ws(',', CASE WHEN id IS NULL THEN 'id' END, CASE WHEN title IS NULL THEN 'title' END,
                 CASE WHEN date IS NULL THEN 'date' END,
                 CASE WHEN journal IS NULL THEN 'journal' END) AS missing
FROM pubs WHERE id IS NULL OR title IS NULL OR date IS NULL OR journal IS NULL"""

PUBLICATION_ID_CONFLICTS_SQL = "WITH" + SQL_PUBLICATIONS + """
SELECT kind, id, count(*) AS rows,
       count(DISTINCT (title, date, journal, source_file)) AS versions
FROM pubs WHERE id IS NOT NULL GROUP BY kind, id HAVING count(*) >= 2"""

PUBLICATION_DATE_NORMALIZE_SQL = "WITH" + SQL_PUBLICATIONS + """
SELECT kind, id, date, """ + sql_pub_date("date") + """ AS pub_date, """ + sql_pub_format(
    "date") + """ AS format FROM pubs"""

PUBLICATION_QUARANTINE_SQL = "WITH" + SQL_PUBLICATIONS + """,
r AS (SELECT kind, id, source_file, CASE
        WHEN id IS NULL THEN 'null_id' WHEN title IS NULL THEN 'null_title'
        WHEN date IS NULL THEN 'null_date' WHEN journal IS NULL THEN 'null_journal'
        WHEN regexp_full_match(title, '[\\s\\x0B\\x{85}\\p{Z}]*') THEN 'blank_title'
        WHEN """ + sql_pub_date("date") + """ IS NULL THEN 'bad_date' END AS reason
      FROM pubs)
SELECT * FROM r WHERE reason IS NOT NULL"""

PUBLICATIONS_EXACT_DEDUP_SQL = "WITH" + SQL_PUBLICATIONS + """
SELECT kind, id, title, date, journal, source_file, count(*) AS copies
FROM pubs GROUP BY kind, id, title, date, journal, source_file"""
