"""Spark session defaults tuned for the jobs. The jobs also run on any other session."""

import math
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Share the codegen cache across passes and micro-batches to avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sorting or aggregating this many narrow rows takes tens of megabytes per task.
ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    conf = SparkConf().setAll(list({**SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("taxaledger").config(conf=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(
    spark: SparkSession, amount: int, per_task: int | None = None
) -> int:
    """Return a partition count for `amount` at about `per_task` each (default `ROWS_PER_TASK`).

    Spark sizes partitions by compressed bytes, which is a poor estimate of memory use for rows
    with repetitive text or rows that fan out after the shuffle.
    """
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(amount / (per_task or ROWS_PER_TASK)))
