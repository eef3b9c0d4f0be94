"""Intermediate results in the shared folder that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkledger.config import scratch_path


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs only the work since the last
    written table, and later steps don't repeat earlier ones.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Total UTF-8 bytes of a text column."""
    from pyspark.sql import functions as F
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
