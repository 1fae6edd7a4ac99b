"""Stage the taxonomy and the register bucketed by taxon, so downstream jobs avoid a shuffle.

Both tables are partitioned by kingdom, and bucketed and sorted by `cd_ref`, so aggregations and
joins on taxon run per bucket. A hot key would skew its bucket, so very frequent taxa go to a
separate partition that is spread over many files and read without bucketing. A per-taxon job runs
on both *shards* (the `share` partition column) and unions the results.

Other readers can treat the tables as plain partitioned Parquet.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from taxaledger.folders import HadoopDirectory
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import find_hot_keys
from taxaledger.session import shuffle_partitions
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.schemas import SCHEMAS, schema_ddl
from taxaledger.sources.tables import read_tables, table_path
from taxaledger.vocabulary import ANIMALS, PLANTS
from taxaledger.workspace import MAX_BUCKETS, run_concurrently

BUCKET_METADATA_FILE = "_BUCKETS.json"
ORDINARY, FREQUENT = "ordinary", "frequent"
ANY_KINGDOM = None

_PARTITION_SCHEMA = "kingdom string, share string"


def stage_by_taxon(dataset: Dataset, tables: Mapping[str, DataFrame]) -> None:
    """Publish stored source tables that have `cd_ref` and `regne` with a common bucket layout.

    The bucket count is the session's shuffle partition count, capped at `MAX_BUCKETS`.
    """
    spark = dataset.spark
    taxon_id = col("cd_ref")
    kingdom = col("regne")
    keys_df = union_tables(
        df.select(taxon_id.alias("value")) for df in tables.values()
    ).dropna()
    is_hot_key = taxon_id.isNull() | taxon_id.isin(
        find_hot_keys(keys_df.groupBy("value").count())
    )
    num_buckets = min(shuffle_partitions(spark), MAX_BUCKETS)
    # Hot keys are only consistent across tables that were staged together, which share this id.
    metadata = json.dumps({"id": uuid.uuid4().hex, "buckets": num_buckets})
    # Partition values cannot distinguish null from an empty string, so `regne` stays a data column.
    partition_columns = {
        "kingdom": when(kingdom.isin(ANIMALS, PLANTS), kingdom).otherwise("other"),
        "share": when(is_hot_key, FREQUENT).otherwise(ORDINARY),
    }

    def write_table(name: str, path: str) -> None:
        table_dir = HadoopDirectory(spark, path)
        df = tables[name].select(*SCHEMAS[name])
        # Repartitioning uses the bucket hash, so each task writes one bucket plus some hot-key rows.
        shuffle_key = when(is_hot_key, xxhash64(*df.columns)).otherwise(taxon_id)
        writer = (
            df.withColumns(partition_columns)
            .repartition(num_buckets, shuffle_key)
            .write.format("parquet")
        )
        writer = (
            writer.partitionBy(*partition_columns)
            .bucketBy(num_buckets, "cd_ref")
            .sortBy("cd_ref")
        )
        writer.saveAsTable(
            _catalog_name(table_dir, metadata), path=unquote(table_dir.uri())
        )
        if not any(entry.startswith("kingdom=") for entry in table_dir.names()):
            df.limit(0).write.mode("append").parquet(path)
        table_dir.create(BUCKET_METADATA_FILE, metadata.encode())

    run_concurrently(
        spark,
        *(partial(dataset.write_version, n, partial(write_table, n)) for n in tables),
    )


def read_shards(
    spark: SparkSession, data_dir: str, kingdom: str | None, *tables: str
) -> list[list[DataFrame]]:
    """Read the tables as shards with disjoint taxa that together cover all rows of `kingdom`.

    `kingdom` is animals, plants or `ANY_KINGDOM`, which includes rows with no kingdom. Tables that
    were not staged together by `stage_by_taxon` are returned as a single shard.
    """
    table_dirs = [
        HadoopDirectory(spark, table_path(spark, data_dir, table)) for table in tables
    ]
    metadata, *other_metadata = {
        table_dir.has(BUCKET_METADATA_FILE) and table_dir.read(BUCKET_METADATA_FILE)
        for table_dir in table_dirs
    }
    if other_metadata or not metadata:
        return [read_tables(spark, data_dir, *tables)]

    def read_shard(shard: str, table: str, table_dir: HadoopDirectory) -> DataFrame:
        schema = f"{schema_ddl(table)}, {_PARTITION_SCHEMA}"
        if shard == ORDINARY:
            df = _register_external_table(table_dir, metadata, schema)
        else:
            df = spark.read.schema(schema).parquet(table_dir.path)
        if kingdom is not ANY_KINGDOM:
            df = df.filter(col("kingdom") == kingdom)
        return df.filter(col("share") == shard).select(*SCHEMAS[table])

    return [
        list(map(partial(read_shard, shard), tables, table_dirs))
        for shard in (ORDINARY, FREQUENT)
    ]


def per_taxon(
    build: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    kingdom: str | None,
    *tables: str,
) -> DataFrame:
    """Apply `build` to each shard of the source tables and union the results.

    `build` must use only rows of `kingdom` and process each taxon independently.
    """
    return union_tables(
        build(*shard) for shard in read_shards(spark, data_dir, kingdom, *tables)
    )


def summarise_register(
    build: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run `per_taxon` for a `build` that reads the full register and no other staged table."""
    return per_taxon(build, spark, data_dir, ANY_KINGDOM, "bdc")


def union_by_taxon(tables: Iterable[DataFrame]) -> DataFrame:
    """Union like `union_tables`, preserving the partitioning of identically bucketed tables.

    Spark does not detect matching partitionings while `cd_ref` is qualified by a table name. Adding
    a column comment creates an unqualified alias that the optimizer does not remove.
    """
    return union_tables(
        df.withMetadata("cd_ref", {"comment": "taxon id"}) for df in tables
    )


def _register_external_table(
    table_dir: HadoopDirectory, metadata: str, schema: str
) -> DataFrame:
    """Register `table_dir` as an external table, as Spark only gets bucketing from the catalog."""
    spark = table_dir.spark
    name = _catalog_name(table_dir, metadata)
    location = unquote(table_dir.uri()).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet"
        " PARTITIONED BY (kingdom, share)"
        f" CLUSTERED BY (cd_ref) SORTED BY (cd_ref) INTO {json.loads(metadata)['buckets']:d} BUCKETS"
        f" LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _catalog_name(table_dir: HadoopDirectory, metadata: str) -> str:
    return (
        "taxaledger_"
        + hashlib.sha256(f"{table_dir.uri()} {metadata}".encode()).hexdigest()[:24]
    )
