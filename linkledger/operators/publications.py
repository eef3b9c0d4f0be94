"""Shaping trials and articles into one publication relation, and the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.config import spread
from linkledger.functions.text import clean_journal
from linkledger.operators.matching import DictionaryProfile, match_terms

TRIAL = "trial"
ARTICLE = "article"
# Columns a publication needs, besides the dictionary's, to yield an edge.
REQUIRED = ("id", "title", "date", "journal")


def trials_as_publications(trials: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Trials with ``scientific_title`` as ``title`` and ``kind = 'trial'``."""
    return trials.select(F.lit(TRIAL).alias("kind"), "id",
                         F.col("scientific_title").alias("title"),
                         "date", "journal", *extra)


def articles_as_publications(articles: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return articles.select(F.lit(ARTICLE).alias("kind"), "id", "title", "date",
                           "journal", *extra)


def publications(trials: DataFrame, articles: DataFrame,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Both corpora in one shape (kind, id, title, date, journal, *extra).

    A plain union: repeated rows stay repeated and nothing is cleaned.
    """
    return trials_as_publications(trials, extra).unionByName(
        articles_as_publications(articles, extra))


def complete_rows(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Rows with a value in every required column (empty text is a value).

    Written as a conjunction of ``IS NOT NULL`` tests, which Spark pushes
    down to the Parquet scan (``dropna`` is not pushed).
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def source_flags(kind_col: str = "kind") -> list:
    """The yes/no flags of the edge list, from the publication kind."""
    is_trial = F.col(kind_col) == F.lit(TRIAL)
    return [F.when(is_trial, "yes").otherwise("no").alias("clinical_trial"),
            F.when(is_trial, "no").otherwise("yes").alias("pubmed")]


def mention_edges(drugs: DataFrame, pubs: DataFrame, keep: tuple[str, ...] = (),
                  profile: DictionaryProfile | None = None) -> DataFrame:
    """One row per (complete dictionary row, complete publication row) match.

    Columns: drug (dictionary spelling), journal (cleaned), kind, date, plus the
    publication columns named in ``keep``. The null filters run before the join
    so they reach the scans; only drug, title and journal travel further.
    """
    terms = complete_rows(drugs, ("atccode", "drug")).select("drug")
    corpus = spread(complete_rows(pubs, REQUIRED).select(
        "kind", "title", "date", "journal", *[c for c in keep if c != "title"]))
    pairs = match_terms(corpus, terms, "title", "drug", profile=profile)
    return pairs.select("drug", clean_journal("journal").alias("journal"),
                        "kind", "date", *keep)
