"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of tables, and returns a DataFrame; all
but the last return the columns of ``documents``. ``run`` writes each step's
result and reads it again, so a step never repeats the work of earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from linkledger.llm import line_dedup, mixing, near_dedup, packing, quality_rules
from linkledger.llm.storage import kept
from linkledger.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality_rules.passing(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line, and documents left without text."""
    cleaned = line_dedup.remove_repeated_lines(docs).filter("n_removed_lines = 0 or text rlike '[^\\\\s]'")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    # Documents without an id are drawn by their text, not all alike.
    sized = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "source",
                        mixing.word_count("text").alias("size"), F.struct(*docs.columns).alias("whole_row"))
    return (mixing.mix(sized).filter("copies > 0")
            .select("whole_row", F.explode(F.expr("sequence(1L, copies)")).alias("copy")).select("whole_row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name)
    return docs
