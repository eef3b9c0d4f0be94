"""Named Parquet tables under one root folder."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API so that
    the same call works for local, HDFS and object-store paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create an empty Parquet table with ``schema`` unless one exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_rows(df: DataFrame, path: str, schema) -> None:
    """Append rows by column name in the table's column order."""
    df.select(*[f.name for f in schema.fields]).write.mode("append").parquet(path)


# --- versioned tables -----------------------------------------------------------
# A table rewritten by a merge job lives in immutable version folders
# ``<root>/v=<n>``; ``<root>/_log`` records one row per committed version with
# the job's progress marker. Readers use the last committed version, so a job
# that dies mid-write leaves the previous version intact and is rerun safely.

def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_log"


def committed_log(spark: SparkSession, root: str) -> DataFrame | None:
    log = _log_path(root)
    return spark.read.parquet(log) if path_exists(spark, log) else None


def last_commit(spark: SparkSession, root: str) -> dict | None:
    """The last commit as ``{"version": n, **marker}``, or None."""
    log = committed_log(spark, root)
    if log is None:
        return None
    row = log.orderBy(log["version"].desc()).first()
    return dict(json.loads(row["marker"]), version=row["version"])


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    row = last_commit(spark, root)
    return None if row is None else read_version(spark, root, row["version"])


def commit_version(spark: SparkSession, root: str, df: DataFrame,
                   marker: dict, previous: dict | None = None) -> int:
    """Write ``df`` as the next version, then record it in the log.

    ``previous`` is the last commit when the caller has already read it.
    """
    row = previous if previous is not None else last_commit(spark, root)
    version = 1 if row is None else row["version"] + 1
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={version}")
    log_commit(spark, root, version, marker)
    return version


def log_commit(spark: SparkSession, root: str, version: int, marker: dict) -> None:
    """Add an entry to the log of the table at ``root``."""
    entry = spark.createDataFrame([(version, json.dumps(marker, default=str))],
                                  "version long, marker string")
    entry.write.mode("append").parquet(_log_path(root))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, through Hadoop's API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Expose the Parquet table at ``path`` to SQL as ``name`` (created only
    if it does not exist yet; the data stays where it is)."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?", name):
        raise ValueError(f"not a table name: {name}")
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{escaped}'")
