"""CSV, JSON-array and JSON Lines readers and writers with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType, separator: str = ",",
             **options) -> DataFrame:
    """CSV files with a header row; columns bind to ``schema`` by position.

    The schema is always given, never inferred. Extra reader options (for
    example ``multiLine`` or ``escape``) pass through to Spark's reader.
    """
    return spark.read.csv(path, schema=schema, sep=separator, header=True,
                          enforceSchema=True, **options)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType,
                     mode: str = "PERMISSIVE", **options) -> DataFrame:
    """Files that each hold one JSON array of objects (fields bound by name).

    Such a file cannot be split, so each is read by one task; many files are
    read in parallel. ``mode="FAILFAST"`` raises on a malformed file.
    """
    return spark.read.json(path, schema=schema, multiLine=True, mode=mode, **options)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A folder of JSON Lines files, read back with a known schema."""
    return spark.read.json(path, schema=schema, multiLine=False, mode="FAILFAST")


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as JSON Lines, replacing earlier output.

    Files are written in parallel unless ``single_file`` asks for one part
    file, which funnels the output through one task (only for small results).
    Null fields are omitted by Spark's writer; read back with the schema.
    """
    if single_file:
        df = df.repartition(1)
    df.write.mode("overwrite").json(path)
