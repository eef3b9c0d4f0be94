"""Reports over the drug-journal mention graph.

A publication mentions a drug when its upper-cased title contains the
upper-cased term; a journal mentions a drug when one of its publications does.
Every report here starts from :func:`edges_from_tables`, which applies the
edge rules once: complete rows only, one edge per (dictionary row, publication
row) match, journal cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.config import scratch_path, spread
from linkledger.functions.dates import YEAR, parse_pub_date
from linkledger.functions.sketches import approx_distinct
from linkledger.functions.text import canonical_spelling, match_key
from linkledger.operators.matching import match_terms
from linkledger.operators.near_miss import near_misses
from linkledger.operators.publications import (
    ARTICLE, TRIAL, mention_edges, publications, source_flags,
)
from linkledger.operators.ranking import (
    dense_top, distinct_counts, top_with_ties,
)
from linkledger.sources.tables import read_table

# A classification code spells nested classes by its first 1, 3, 4, 5 and 7
# characters and may end after any of them.
CLASS_CODE = r"[A-Z]([0-9]{2}([A-Z]([A-Z]([0-9]{2})?)?)?)?"
CLASS_LENGTHS = (1, 3, 4, 5, 7)


def read_mention_inputs(spark: SparkSession, root: str,
                        extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    drugs = read_table(spark, root, "drugs")
    pubs = publications(read_table(spark, root, "clinical_trials"),
                        read_table(spark, root, "articles"), extra)
    return drugs, pubs


def edges_from_tables(spark: SparkSession, root: str,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    drugs, pubs = read_mention_inputs(spark, root)
    return mention_edges(drugs, pubs, keep=keep)


# --- edge list --------------------------------------------------------------

def publication_graph(edges: DataFrame) -> DataFrame:
    """The dated edge list: drug, journal, clinical_trial, pubmed, date."""
    return edges.select("drug", "journal", *source_flags(), "date")


def publication_graph_report(spark: SparkSession, root: str) -> DataFrame:
    return publication_graph(edges_from_tables(spark, root))


def drug_journal_pairs(edges: DataFrame) -> DataFrame:
    """Distinct (drug, journal) pairs with the number of edges behind each."""
    return edges.groupBy("drug", "journal").agg(F.count(F.lit(1)).alias("edges"))


def drug_journal_pairs_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_journal_pairs(edges_from_tables(spark, root))


# --- journal rankings ---------------------------------------------------------

def journal_drug_counts(edges: DataFrame) -> DataFrame:
    """Distinct drug spellings per cleaned journal (case-sensitive)."""
    return distinct_counts(edges, "journal", "drug", "drugs_count")


def journal_drug_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return journal_drug_counts(edges_from_tables(spark, root))


def top_journals(edges: DataFrame) -> DataFrame:
    """Journals mentioning the most distinct drugs; every tie is returned."""
    return top_with_ties(journal_drug_counts(edges), "drugs_count")


def top_journals_report(spark: SparkSession, root: str) -> DataFrame:
    return top_journals(edges_from_tables(spark, root))


def top_journals_by_source(edges: DataFrame) -> DataFrame:
    """The leading journals computed separately for trials and for articles."""
    counts = distinct_counts(edges, ["kind", "journal"], "drug", "drugs_count")
    return top_with_ties(counts, "drugs_count", by=["kind"])


def top_journals_by_source_report(spark: SparkSession, root: str) -> DataFrame:
    return top_journals_by_source(edges_from_tables(spark, root))


def journal_drug_ranking(edges: DataFrame, ranks: int = 10) -> DataFrame:
    """Leaderboard: journals in the ``ranks`` best dense ranks of drug count."""
    return dense_top(journal_drug_counts(edges), "drugs_count", ranks).select(
        "journal", "drugs_count", F.col("rank").cast("int").alias("rank"))


def journal_drug_ranking_report(spark: SparkSession, root: str,
                                ranks: int = 10) -> DataFrame:
    return journal_drug_ranking(edges_from_tables(spark, root), ranks)


def approx_distinct_drugs_per_journal(edges: DataFrame) -> DataFrame:
    """Sketch-based distinct drug count per journal (theta sketch)."""
    return edges.groupBy("journal").agg(approx_distinct("drug").alias("drugs_estimate"))


def approx_distinct_drugs_per_journal_report(spark: SparkSession,
                                             root: str) -> DataFrame:
    return approx_distinct_drugs_per_journal(edges_from_tables(spark, root))


# --- per-drug views -----------------------------------------------------------

def drug_journal_degrees(edges: DataFrame) -> DataFrame:
    """Per drug: distinct journals, edges, and edges coming from trials."""
    return edges.groupBy("drug").agg(
        F.count_distinct("journal").alias("journals"),
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("kind") == TRIAL, 1)).alias("trial_edges"))


def drug_journal_degrees_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_journal_degrees(edges_from_tables(spark, root))


def unmentioned_drugs(drugs: DataFrame, edges: DataFrame) -> DataFrame:
    """Dictionary rows (non-null term) that take part in no edge.

    A row takes part in an edge only when its code is non-null and its
    spelling matched some complete publication, so a null-code row is always
    listed. Repeated rows are listed each time.
    """
    matched = edges.select("drug").distinct().withColumn("_matched", F.lit(True))
    return (drugs.where(F.col("drug").isNotNull())
            .join(matched, "drug", "left")
            .where(F.col("atccode").isNull() | F.col("_matched").isNull())
            .select("atccode", "drug"))


def unmentioned_drugs_report(spark: SparkSession, root: str) -> DataFrame:
    drugs, pubs = read_mention_inputs(spark, root)
    return unmentioned_drugs(drugs, mention_edges(drugs, pubs))


def drug_cooccurrence_pairs(edges_with_row: DataFrame, row_col: str = "_pub") -> DataFrame:
    """Pairs of distinct drug spellings matched in the same publication row.

    Each publication row's matched spellings are gathered (bounded by its
    title) and sorted; pairs are generated from that list, so no self-join is
    needed, and pair counts are pre-aggregated before the final shuffle.
    """
    per_row = (edges_with_row.groupBy(row_col)
               .agg(F.array_sort(F.collect_set("drug")).alias("d"))
               .where(F.size("d") >= 2))
    firsts = per_row.select("d", F.posexplode("d").alias("i", "drug_a"))
    pairs = firsts.select("drug_a", F.explode(
        F.slice("d", F.col("i") + 2, F.size("d"))).alias("drug_b"))
    return pairs.groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("publications"))


def drug_cooccurrence_pairs_report(spark: SparkSession, root: str) -> DataFrame:
    drugs, pubs = read_mention_inputs(spark, root)
    # The id is assigned at the scan, before any shuffle, so a recomputed
    # partition gets the same ids.
    pubs = pubs.withColumn("_pub", F.monotonically_increasing_id())
    return drug_cooccurrence_pairs(mention_edges(drugs, pubs, keep=("_pub",)))


# --- dated views ----------------------------------------------------------------

def dated_edges(edges: DataFrame) -> DataFrame:
    """Edges whose date parses, with the parsed ``day``."""
    day, _ = parse_pub_date("date")
    return edges.withColumn("day", day).where(F.col("day").isNotNull())


def drug_first_mention(edges: DataFrame) -> DataFrame:
    """Earliest dated mention of each drug, and which journals made it."""
    per_day = dated_edges(edges).groupBy("drug", "day").agg(
        F.min("journal").alias("first_journal"),
        F.count_distinct("journal").alias("journals_on_first_date"))
    first = per_day.groupBy("drug").agg(
        F.min(F.struct("day", "first_journal", "journals_on_first_date")).alias("f"))
    return first.select("drug", F.col("f.day").alias("first_date"),
                        "f.first_journal", "f.journals_on_first_date")


def drug_first_mention_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_first_mention(edges_from_tables(spark, root))


def drug_mentions_monthly(edges: DataFrame) -> DataFrame:
    """Edges per drug and calendar month of publication, split by source."""
    return (dated_edges(edges)
            .groupBy("drug", F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("edges"),
                 F.count(F.when(F.col("kind") == TRIAL, 1)).alias("trial_edges"),
                 F.count(F.when(F.col("kind") == ARTICLE, 1)).alias("article_edges")))


def drug_mentions_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_mentions_monthly(edges_from_tables(spark, root))


def journal_drug_timeline(edges: DataFrame) -> DataFrame:
    """Per journal and year: distinct drugs, and drugs new to the journal.

    A drug's first year in a journal comes from a window over its own
    (journal, drug) years, so the distinct triples are derived only once.
    """
    jdy = (dated_edges(edges)
           .select("journal", "drug", F.year("day").alias("year")).distinct())
    first = F.min("year").over(Window.partitionBy("journal", "drug"))
    return (jdy.withColumn("first_year", first)
            .groupBy("journal", "year")
            .agg(F.count(F.lit(1)).alias("drugs"),
                 F.count(F.when(F.col("year") == F.col("first_year"), 1)).alias("new_drugs"))
            .select("journal", F.col("year").cast("int").alias("year"), "drugs",
                    "new_drugs"))


def journal_drug_timeline_report(spark: SparkSession, root: str) -> DataFrame:
    return journal_drug_timeline(edges_from_tables(spark, root))


def journal_counts_after_merge(edges: DataFrame) -> DataFrame:
    """Distinct drugs per journal once spelling variants are merged.

    Journals whose cleaned spellings differ only in case or white space are
    grouped under their canonical form; the result shows the merged count
    beside the largest count of any single spelling, for every canonical
    form reached by two or more spellings.
    """
    links = (edges.select(canonical_spelling("journal").alias("canonical"), "journal",
                          "drug").distinct())
    spellings = (links.groupBy("canonical", "journal").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings"),
                                           F.max("n").alias("best_spelling_count"))
                 .where(F.col("spellings") >= 2))
    merged = distinct_counts(links, "canonical", "drug", "drugs_count")
    return spellings.join(merged, "canonical").select(
        "canonical", "spellings", "drugs_count", "best_spelling_count")


def journal_counts_after_merge_report(spark: SparkSession, root: str) -> DataFrame:
    return journal_counts_after_merge(edges_from_tables(spark, root))


def drug_mention_spikes(edges: DataFrame, factor: float = 3.0,
                        trailing: int = 6) -> DataFrame:
    """Drug-months whose edge count is at least ``factor`` times the drug's
    average over the ``trailing`` preceding calendar months, or those since its
    first mention if they are fewer. Months without edges count as 0; a drug's
    first month has no history and is skipped.

    The window runs per drug over its months, so each window partition holds
    one drug's monthly counts, not its edges.
    """
    monthly = drug_mentions_monthly(edges).select("drug", "month", "edges")
    index = F.year("month") * 12 + F.month("month")
    w = (Window.partitionBy("drug").orderBy(index)
         .rangeBetween(-trailing, -1))
    first = F.min("month").over(Window.partitionBy("drug"))
    return (monthly.withColumn("history", F.coalesce(F.sum("edges").over(w), F.lit(0)))
            .withColumn("first", first).where(F.col("month") > F.col("first"))
            .withColumn("since", index - (F.year("first") * 12 + F.month("first")))
            .withColumn("trailing_avg", F.col("history") / F.least("since", F.lit(trailing)))
            .where(F.col("edges") >= F.lit(factor) * F.col("trailing_avg"))
            .select("drug", "month", "edges", "trailing_avg"))


def drug_mention_spikes_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_mention_spikes(edges_from_tables(spark, root))


def drug_class_mentions(drugs: DataFrame, pubs: DataFrame) -> DataFrame:
    """Distinct drugs and journals, and edges, per therapeutic class.

    Titles are matched once per spelling and summed per journal before the
    classes come in, so a drug held by many codes costs no further matching.
    """
    held = drugs.where(F.col("drug").isNotNull() & F.col("atccode").rlike(rf"\A{CLASS_CODE}\z"))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.substring("atccode", 1, n).alias("class"),
                                (F.length("atccode") >= n).alias("spelled"))
                       for level, n in enumerate(CLASS_LENGTHS, 1)])
    classes = (held.select("drug", F.inline(levels)).where("spelled")
               .groupBy("drug", "level", "class").agg(F.count(F.lit(1)).alias("codes")))
    spellings = held.select("drug").distinct().withColumn("atccode", F.lit(""))
    return (drug_journal_pairs(mention_edges(spellings, pubs)).join(classes, "drug")
            .groupBy("class", "level")
            .agg(F.count_distinct("drug").alias("drugs"), F.count_distinct("journal").alias("journals"),
                 F.sum(F.col("edges") * F.col("codes")).alias("edges")))


def drug_class_mentions_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_class_mentions(*read_mention_inputs(spark, root))


def misspelled_drug_mentions(drugs: DataFrame, titles: DataFrame, shortest: int = 6) -> DataFrame:
    """Title words one typing error away from a drug name that the title lacks.

    ``titles`` has one column, ``title``. Names and titles are upper-cased first;
    only names of letters and digits with at least ``shortest`` characters take
    part. ``publications`` counts the rows with such a title, and ``is_term`` tells
    that the word is itself a drug name, so probably no error.

    Near misses are found among distinct words. Only their few pairs meet the
    titles again, to leave out those that also hold the name itself.
    """
    spark = drugs.sparkSession
    names = drugs.where(F.col("drug").isNotNull()).select(match_key("drug").alias("word")).distinct()
    terms = names.where(F.col("word").rlike(r"\A[\p{L}\p{Nd}]+\z") & (F.length("word") >= shortest))
    found = F.array_distinct(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{Nd}]+"), 0))
    words = (spread(titles.where(F.col("title").isNotNull())).select(match_key("title").alias("title"))
             .withColumn("word", F.explode(found)).where(F.length("word") >= shortest - 1))
    pairs = near_misses(terms.withColumnRenamed("word", "drug"), words.select("word"), "drug", "word")
    # Written, so that Spark knows their size when it plans the join with the titles.
    path = scratch_path(spark, "near-misses")
    pairs.join(names.withColumn("is_term", F.lit(True)), "word", "left").write.parquet(path)
    return (words.join(spark.read.parquet(path), "word").where(~F.contains("title", "drug"))
            .groupBy("drug", "word")
            .agg(F.count(F.lit(1)).alias("publications"), F.coalesce(F.first("is_term"), F.lit(False)).alias("is_term")))


def misspelled_drug_mentions_report(spark: SparkSession, root: str) -> DataFrame:
    drugs, pubs = read_mention_inputs(spark, root)
    return misspelled_drug_mentions(drugs, pubs.select("title"))


def drug_links(edges: DataFrame) -> DataFrame:
    """One nested document per drug: the distinct trials, articles and journals
    that mention it, each with its date and in order. ``edges`` needs the id.

    Repeated links go before a drug's lists are gathered, so a list is only as
    long as the document that it becomes.
    """
    links = edges.select("drug", F.inline(F.array(
        F.struct(F.col("kind").alias("list"), F.col("id").alias("value"), "date"),
        F.struct(F.lit("journal").alias("list"), F.col("journal").alias("value"), "date")))).distinct()

    def listed(kind: str, name: str) -> Column:
        item = F.struct(F.col("value").alias(name), "date")
        return F.sort_array(F.collect_list(F.when(F.col("list") == kind, item)))

    return links.groupBy("drug").agg(listed(TRIAL, "id").alias("trials"), listed(ARTICLE, "id").alias("articles"),
                                     listed("journal", "journal").alias("journals"))


# --- names inside longer words -------------------------------------------------

# Holds between two characters unless both are letters or digits.
WORD_GAP = r"(?:(?<![\p{L}\p{Nd}])|(?![\p{L}\p{Nd}]))"


def embedded_mentions(edges: DataFrame) -> DataFrame:
    """Edges per drug, and those whose title holds the name only inside longer
    words, as ethanol in methanol. ``edges`` needs the title."""
    quoted = F.concat(F.lit("\\Q"), F.replace(F.upper("drug"), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    stands_free = F.regexp_like(F.upper("title"), F.concat(F.lit(WORD_GAP), quoted, F.lit(WORD_GAP)))
    return edges.groupBy("drug").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when((F.col("drug") != "") & ~stands_free, 1)).alias("embedded_edges"))


def embedded_mention_report(spark: SparkSession, root: str) -> DataFrame:
    return embedded_mentions(edges_from_tables(spark, root, keep=("title",)))


# --- raw matching ------------------------------------------------------------------

def drug_title_matches(drugs: DataFrame, pubs: DataFrame) -> DataFrame:
    """Every dictionary row against every publication title, before any null
    filtering or cleaning: only the term and the title must be non-null."""
    return match_terms(spread(pubs), drugs, "title", "drug").select(
        "atccode", "drug", "kind", "id", "title", "date", "journal")


def drug_title_matches_report(spark: SparkSession, root: str) -> DataFrame:
    drugs, pubs = read_mention_inputs(spark, root)
    return drug_title_matches(drugs, pubs)


def dictionary_overlaps(drugs: DataFrame) -> DataFrame:
    """Ordered pairs of different spellings where one contains the other."""
    spellings = drugs.where(F.col("drug").isNotNull()).select("drug").distinct()
    outer = spellings.select(F.col("drug").alias("outer_drug"))
    inner = spellings.select(F.col("drug").alias("inner_drug"))
    return (match_terms(outer, inner, "outer_drug", "inner_drug")
            .where(F.col("inner_drug") != F.col("outer_drug"))
            .select("inner_drug", "outer_drug"))


def dictionary_overlaps_report(spark: SparkSession, root: str) -> DataFrame:
    return dictionary_overlaps(read_table(spark, root, "drugs"))




# --- reference SQL (DuckDB) ----------------------------------------------------
# Each statement states a report's result over the raw tables, for tests.
# DuckDB's upper() maps single characters only, so the characters whose
# upper-case form is several letters are expanded first: sharp s and the Latin
# ligatures ff, fi, fl, ffi, ffl, long s t, s t.
def sql_full_upper(x: str) -> str:
    return ("upper(replace(replace(replace(replace(replace(replace(replace("
            f"replace({x}, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), "
            "'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st'))")


def sql_clean_journal(x: str) -> str:
    return f"trim(regexp_replace({x}, '\\\\x[0-9a-f]{{2}}', '', 'g'), ' ')"


_SQL_DMY = f"'[0-9]{{2}}/[0-9]{{2}}/{YEAR}'"
_SQL_ISO = f"'{YEAR}-[0-9]{{2}}-[0-9]{{2}}'"
_SQL_LONG = ("'[1-9][0-9]? (January|February|March|April|May|June|July|August|"
             f"September|October|November|December) {YEAR}'")


def sql_pub_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, {_SQL_DMY}) THEN try_strptime({x}, '%d/%m/%Y')::DATE "
            f"WHEN regexp_full_match({x}, {_SQL_ISO}) THEN try_strptime({x}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({x}, {_SQL_LONG}) THEN try_strptime({x}, '%-d %B %Y')::DATE END)")


def sql_pub_format(x: str) -> str:
    return (f"(CASE WHEN {sql_pub_date(x)} IS NULL THEN NULL "
            f"WHEN regexp_full_match({x}, {_SQL_DMY}) THEN 'dmy' "
            f"WHEN regexp_full_match({x}, {_SQL_ISO}) THEN 'iso' ELSE 'long' END)")


SQL_PUBLICATIONS = """
pubs AS (
  SELECT 'trial' AS kind, id, scientific_title AS title, date, journal, source_file,
         'trial' || CAST(row_number() OVER () AS VARCHAR) AS pub_row
  FROM clinical_trials
  UNION ALL
  SELECT 'article', id, title, date, journal, source_file,
         'article' || CAST(row_number() OVER () AS VARCHAR)
  FROM articles)"""

SQL_EDGES = "WITH" + SQL_PUBLICATIONS + """,
edges AS (
  SELECT d.drug, """ + sql_clean_journal("p.journal") + """ AS journal, p.kind, p.date, p.pub_row
  FROM drugs d JOIN pubs p
  ON contains(""" + sql_full_upper("p.title") + ", " + sql_full_upper("d.drug") + """)
  WHERE d.atccode IS NOT NULL AND d.drug IS NOT NULL AND p.id IS NOT NULL
    AND p.title IS NOT NULL AND p.date IS NOT NULL AND p.journal IS NOT NULL),
dated AS (SELECT * FROM (SELECT *, """ + sql_pub_date("date") + """ AS day FROM edges)
          WHERE day IS NOT NULL),
counts AS (SELECT journal, count(DISTINCT drug) AS drugs_count FROM edges GROUP BY journal)
"""

PUBLICATION_GRAPH_SQL = SQL_EDGES + """
SELECT drug, journal, CASE WHEN kind = 'trial' THEN 'yes' ELSE 'no' END AS clinical_trial,
       CASE WHEN kind = 'trial' THEN 'no' ELSE 'yes' END AS pubmed, date
FROM edges"""

DRUG_JOURNAL_PAIRS_SQL = SQL_EDGES + """
SELECT drug, journal, count(*) AS edges FROM edges GROUP BY drug, journal"""

JOURNAL_DRUG_COUNTS_SQL = SQL_EDGES + "SELECT journal, drugs_count FROM counts"

TOP_JOURNALS_SQL = SQL_EDGES + """
SELECT journal, drugs_count FROM counts
WHERE drugs_count = (SELECT max(drugs_count) FROM counts)"""

TOP_JOURNALS_BY_SOURCE_SQL = SQL_EDGES + """,
k AS (SELECT kind, journal, count(DISTINCT drug) AS drugs_count FROM edges GROUP BY kind, journal)
SELECT kind, journal, drugs_count FROM k
WHERE drugs_count = (SELECT max(drugs_count) FROM k k2 WHERE k2.kind = k.kind)"""

JOURNAL_DRUG_RANKING_SQL = SQL_EDGES + """
SELECT * FROM (SELECT journal, drugs_count,
  CAST(dense_rank() OVER (ORDER BY drugs_count DESC) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10"""

DRUG_JOURNAL_DEGREES_SQL = SQL_EDGES + """
SELECT drug, count(DISTINCT journal) AS journals, count(*) AS edges,
       count(*) FILTER (WHERE kind = 'trial') AS trial_edges
FROM edges GROUP BY drug"""

UNMENTIONED_DRUGS_SQL = SQL_EDGES + """
SELECT atccode, drug FROM drugs d
WHERE drug IS NOT NULL
  AND (atccode IS NULL OR NOT EXISTS (SELECT 1 FROM edges e WHERE e.drug = d.drug))"""

DRUG_COOCCURRENCE_PAIRS_SQL = SQL_EDGES + """,
per_row AS (SELECT DISTINCT pub_row, drug FROM edges)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS publications
FROM per_row a JOIN per_row b ON a.pub_row = b.pub_row AND a.drug < b.drug
GROUP BY a.drug, b.drug"""

DRUG_FIRST_MENTION_SQL = SQL_EDGES + """,
firsts AS (SELECT drug, min(day) AS first_date FROM dated GROUP BY drug)
SELECT f.drug, f.first_date, min(d.journal) AS first_journal,
       count(DISTINCT d.journal) AS journals_on_first_date
FROM firsts f JOIN dated d ON d.drug = f.drug AND d.day = f.first_date
GROUP BY f.drug, f.first_date"""

DRUG_MENTIONS_MONTHLY_SQL = SQL_EDGES + """
SELECT drug, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS edges,
       count(*) FILTER (WHERE kind = 'trial') AS trial_edges,
       count(*) FILTER (WHERE kind = 'article') AS article_edges
FROM dated GROUP BY ALL"""

JOURNAL_DRUG_TIMELINE_SQL = SQL_EDGES + """,
jdy AS (SELECT DISTINCT journal, drug, CAST(year(day) AS INTEGER) AS year FROM dated),
firsts AS (SELECT journal, drug, min(year) AS year FROM jdy GROUP BY ALL)
SELECT journal, year, count(*) AS drugs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM firsts f WHERE f.journal = jdy.journal
                                      AND f.drug = jdy.drug AND f.year = jdy.year)) AS new_drugs
FROM jdy GROUP BY journal, year"""

DRUG_TITLE_MATCHES_SQL = "WITH" + SQL_PUBLICATIONS + """
SELECT d.atccode, d.drug, p.kind, p.id, p.title, p.date, p.journal
FROM drugs d JOIN pubs p
  ON contains(""" + sql_full_upper("p.title") + ", " + sql_full_upper("d.drug") + """)
WHERE d.drug IS NOT NULL AND p.title IS NOT NULL"""

DICTIONARY_OVERLAPS_SQL = """
WITH s AS (SELECT DISTINCT drug FROM drugs WHERE drug IS NOT NULL)
SELECT i.drug AS inner_drug, o.drug AS outer_drug
FROM s i JOIN s o ON i.drug <> o.drug
  AND contains(""" + sql_full_upper("o.drug") + ", " + sql_full_upper("i.drug") + ")"

JOURNAL_COUNTS_AFTER_MERGE_SQL = SQL_EDGES + """,
c AS (SELECT *, trim(regexp_replace(lower(journal), '\\s+', ' ', 'g'), ' ') AS canonical
      FROM edges),
per AS (SELECT canonical, journal, count(DISTINCT drug) AS n FROM c GROUP BY ALL),
sp AS (SELECT canonical, count(*) AS spellings, max(n) AS best_spelling_count
       FROM per GROUP BY canonical HAVING count(*) >= 2)
SELECT sp.canonical, sp.spellings, m.drugs_count, sp.best_spelling_count
FROM sp JOIN (SELECT canonical, count(DISTINCT drug) AS drugs_count FROM c GROUP BY 1) m
  ON m.canonical = sp.canonical"""

DRUG_MENTION_SPIKES_SQL = SQL_EDGES + """,
m AS (SELECT drug, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS edges
      FROM dated GROUP BY ALL),
h AS (SELECT a.drug, a.month, a.edges, coalesce(sum(b.edges), 0) AS history,
             least(6, datediff('month', (SELECT min(d.month) FROM m d WHERE d.drug = a.drug), a.month))::DOUBLE AS known
      FROM m a LEFT JOIN m b ON a.drug = b.drug
       AND (year(b.month) * 12 + month(b.month)) BETWEEN
           (year(a.month) * 12 + month(a.month)) - 6 AND (year(a.month) * 12 + month(a.month)) - 1
      WHERE a.month > (SELECT min(c.month) FROM m c WHERE c.drug = a.drug)
      GROUP BY a.drug, a.month, a.edges)
SELECT drug, month, edges, history / known AS trailing_avg FROM h
WHERE edges >= 3.0 * (history / known)"""

DRUG_CLASS_MENTIONS_SQL = SQL_EDGES + """,
c AS (SELECT drug, level, substr(atccode, 1, n) AS class, count(*) AS codes
      FROM drugs, (VALUES (1, 1), (2, 3), (3, 4), (4, 5), (5, 7)) v(level, n)
      WHERE regexp_full_match(atccode, '""" + CLASS_CODE + """') AND length(atccode) >= n
      GROUP BY ALL),
m AS (SELECT DISTINCT drug, journal, kind, pub_row FROM edges)
SELECT class, level, count(DISTINCT drug) AS drugs, count(DISTINCT journal) AS journals,
       sum(codes) AS edges
FROM m JOIN c USING (drug) GROUP BY class, level"""
