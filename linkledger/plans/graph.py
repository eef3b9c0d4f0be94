"""Graph and similarity analyses of the drug-journal mention graph.

Vertices are the distinct drug spellings and cleaned journals with edges; a
drug and a journal are adjacent when at least one edge joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.graph import component_labels, pagerank_bipartite, undirected
from linkledger.operators.similarity import jaccard_pairs
from linkledger.plans.mentions import SQL_EDGES, edges_from_tables


def drug_journal_components(edges: DataFrame) -> DataFrame:
    """(type, name, component): component is the smallest journal name in
    the vertex's connected component."""
    # A leading digit tells the two kinds of vertex apart and makes the
    # smallest vertex of a component a journal.
    links = edges.select(F.concat(F.lit("0"), "journal").alias("journal"),
                         F.concat(F.lit("1"), "drug").alias("drug")).distinct()
    name = lambda col: F.expr(f"substring({col}, 2)")
    return component_labels(undirected(links, "journal", "drug")).select(
        F.when(F.col("node").startswith("0"), "journal").otherwise("drug").alias("type"),
        name("node").alias("name"), name("label").alias("component"))


def drug_journal_components_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_journal_components(edges_from_tables(spark, root))


def drug_journal_pagerank(edges: DataFrame) -> DataFrame:
    """PageRank of every drug and journal; the graph is bipartite, so the
    block Gauss-Seidel form converges in about half the passes."""
    links = edges.select(F.col("drug").alias("left"),
                         F.col("journal").alias("right")).distinct()
    ranks = pagerank_bipartite(links)
    kind = F.when(F.col("side") == "left", "drug").otherwise("journal")
    return ranks.select(kind.alias("type"), F.col("node").alias("name"),
                        F.col("rank").alias("pagerank"))


def drug_journal_pagerank_report(spark: SparkSession, root: str) -> DataFrame:
    return drug_journal_pagerank(edges_from_tables(spark, root))


def journal_drug_sets(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("journal").alias("group"),
                        F.col("drug").alias("item")).distinct()


def journal_similarity(edges: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Journal pairs whose drug sets have Jaccard >= ``threshold`` (exact)."""
    return jaccard_pairs(journal_drug_sets(edges), threshold).select(
        F.col("a").alias("journal_a"), F.col("b").alias("journal_b"), "shared",
        F.col("jaccard").cast("double").alias("jaccard"))


def journal_similarity_report(spark: SparkSession, root: str) -> DataFrame:
    return journal_similarity(edges_from_tables(spark, root))


def approx_journal_similarity(edges: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Journal pairs with strongly overlapping drug sets, none missed.

    The higher threshold shortens the prefixes that propose candidates, which
    keeps this cheaper than :func:`journal_similarity` on large catalogues.
    """
    return jaccard_pairs(journal_drug_sets(edges), threshold).select(
        F.col("a").alias("journal_a"), F.col("b").alias("journal_b"),
        F.col("jaccard").cast("double").alias("jaccard_estimate"))


def approx_journal_similarity_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_journal_similarity(edges_from_tables(spark, root))


# --- reference SQL (DuckDB) ---------------------------------------------------------

JOURNAL_SIMILARITY_SQL = SQL_EDGES + """,
s AS (SELECT DISTINCT journal, drug FROM edges),
n AS (SELECT journal, count(*) AS size FROM s GROUP BY journal),
p AS (SELECT x.journal AS journal_a, y.journal AS journal_b, count(*) AS shared
      FROM s x JOIN s y ON x.drug = y.drug AND x.journal < y.journal GROUP BY 1, 2)
SELECT journal_a, journal_b, shared,
       shared / (na.size + nb.size - shared) AS jaccard
FROM p JOIN n na ON na.journal = p.journal_a JOIN n nb ON nb.journal = p.journal_b
WHERE shared / (na.size + nb.size - shared) >= 0.5"""
