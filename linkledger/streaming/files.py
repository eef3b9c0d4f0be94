"""How many of the landed files a stream takes at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Bytes of files in a batch, unless the number of files is fixed.
BATCH_BYTES = 256 * 1024 * 1024


def file_stream(spark: SparkSession, files_per_batch: int | None = None) -> DataStreamReader:
    """A reader whose batches take ``files_per_batch`` files or, by default, as many
    as make up ``BATCH_BYTES``: a batch has a fixed cost, so thousands of small
    files must not mean thousands of batches. Each file is still read once."""
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
