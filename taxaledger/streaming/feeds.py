"""Streaming Parquet sources and helpers for running jobs with the availableNow trigger."""

import hashlib
import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from taxaledger.folders import HadoopDirectory
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.schemas import SCHEMAS, schema_ddl
from taxaledger.sources.tables import conform_to_schema, read_table, table_path

FILES_PER_BATCH = 10_000

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, using a source table's declared schema."""
    reader = spark.readStream.schema(schema_ddl(table_name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_archive(
    data_dir: str, table_name: str, dataset: Dataset, num_batches: int = 3
) -> DataFrame:
    """Stream an archived source table in several micro-batches to backfill a job's `dataset`.

    Micro-batches consist of whole files, and an archive may be a single file. Each call therefore
    first copies new archive files to the dataset's feed, exactly once, splitting them into smaller
    files. A dataset is permanently bound to one archive; passing another raises ValueError.
    """
    spark = dataset.spark
    archive_path = table_path(spark, data_dir, table_name)
    _bind_identity(dataset, "source", HadoopDirectory(spark, archive_path).uri())
    archive_df = read_table(spark, data_dir, table_name)
    feed_path = (dataset.folder / "feed").path
    # A glob pattern lets the path refer to either a single file or a directory.
    pattern = "{}/{{{}}}".format(*archive_path.rsplit("/", 1))
    source = spark.readStream.schema(spark.read.parquet(archive_path).schema).parquet(
        pattern
    )
    writer = conform_to_schema(
        source, SCHEMAS[table_name], table_name
    ).writeStream.format("parquet")
    writer = writer.options(
        path=feed_path, maxRecordsPerFile=math.ceil(archive_df.count() / num_batches)
    )
    _run_query(writer, dataset.folder / "feed_checkpoint")
    num_files = len(
        spark.read.schema(schema_ddl(table_name)).parquet(feed_path).inputFiles()
    )
    return read_feed(
        spark,
        feed_path,
        table_name,
        min(math.ceil(num_files / num_batches), FILES_PER_BATCH) or 1,
    )


def process_available_batches(
    stream: DataFrame, dataset: Dataset, write_batch: Callable[[DataFrame, int], object]
) -> None:
    """Process all available input in update mode, calling `write_batch` for each micro-batch.

    Offsets and state are checkpointed in the dataset, so the next call resumes where this one
    finished or was interrupted. An uncommitted batch is replayed with the same batch ID. Unless the
    session configures a state store, RocksDB is used to keep growing state off the heap.
    """
    for key, value in STATE_SETTINGS.items():
        if stream.sparkSession.conf.get(key, None) is None:
            stream.sparkSession.conf.set(key, value)
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    _run_query(writer, dataset.folder / "checkpoint")


def bind_release(dataset: Dataset, *static_tables: DataFrame) -> None:
    """Bind a stream's dataset to a fingerprint of its static tables' input files.

    Raises ValueError if the file paths, sizes or modification times differ from an earlier call.
    """
    paths = sorted({unquote(path) for df in static_tables for path in df.inputFiles()})
    files = dataset.spark.read.format("binaryFile").load(paths)
    fingerprint = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    _bind_identity(dataset, "release", f"{len(paths)} files, stamped {fingerprint}")


def _bind_identity(dataset: Dataset, kind: str, identity: str) -> None:
    marker_dir = dataset.folder / kind
    marker_name = hashlib.sha256(identity.encode()).hexdigest()
    if not marker_dir.names():
        marker_dir.create(marker_name, identity.encode())
    elif not marker_dir.has(marker_name):
        raise ValueError(
            f"{dataset.folder.path} follows another {kind}; use a new output folder"
        )


def _run_query(writer: DataStreamWriter, checkpoint_dir: HadoopDirectory) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
