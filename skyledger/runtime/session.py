"""SparkSession setup for the CLI. The library itself works with any session passed to it."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Lookup joins rely on adaptive query execution to split partitions skewed by a hot key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled rows compress to a few bytes but are costly to parse and write, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterations and micro-batches repeat their plans, which generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark config value for the duration of the block. Other threads using the session also see it."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
