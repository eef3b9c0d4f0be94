"""Session-level helpers shared by all jobs: scratch storage and parallelism."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest dictionary or lookup side we are willing to broadcast, in rows.
# Anything larger falls back to a shuffled join.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh local folder, which is
    then registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="linkledger-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame that arrives in fewer partitions than cores.

    A large input already comes in many file splits and is left alone, so this
    adds a shuffle only where the scan would otherwise starve the cluster (for
    example a single Parquet row group feeding a CPU-heavy text match).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value for Python workers.

    Pandas functions handed to ``applyInPandas`` then reach executors with
    their code, so the workers need pandas but not this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
