"""Limit the size of the Arrow batches that transfer text from the JVM to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below a multiple of the task slice size, because a batch includes the row that takes it over the limit.
MAX_BATCH_BYTES = 4_000_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    Spark's default is 64 MB, and each task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)
