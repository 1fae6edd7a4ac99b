"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from taxaledger.folders import HadoopDirectory

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="taxaledger-"))
    return sc.getCheckpointDir()


def get_run_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, named after the application ID.

    Its contents are not needed after the application ends, so a retention policy may delete them.
    """
    return f"{get_checkpoint_dir(spark)}/run-{spark.sparkContext.applicationId}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the run directory."""
    return f"{get_run_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates lineage, keeps generated IDs stable and gives later joins accurate size stats.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("value")), label)
    return materialized, observation.get["value"]


def materialize_and_count(
    rows: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and, in the same pass, count all rows or those matching `condition`."""
    count_expr = count("*") if condition is None else count_if(condition)
    return materialize_and_measure(rows, label, count_expr)


@contextmanager
def materialized_in_buckets(
    rows: DataFrame, label: str, key: str, buckets: int
) -> Iterator[DataFrame]:
    """Materialize `rows` as a bucketed table to avoid a shuffle when grouping or joining on `key`.

    Each task writes one file per bucket in its partition, so partitions should contain few keys.
    Spark keeps bucketing metadata only in the catalog, so the table stays registered until exit.
    """
    spark = rows.sparkSession
    table_name = f"taxaledger_{uuid.uuid4().hex}"
    path = unquote(HadoopDirectory(spark, new_temp_path(spark, label)).uri())
    writer = rows.write.format("parquet").bucketBy(min(buckets, MAX_BUCKETS), key)
    writer.saveAsTable(table_name, path=path)
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
