"""Publish regional red-list updates between releases as new versions of the fauna `Region`.

Each version reuses the files of unchanged regions, and earlier versions remain readable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from taxaledger.operators.changes import DELETE, INSERT, UPDATE, build_change_log
from taxaledger.operators.frames import union_tables
from taxaledger.plans.patches import STANDARD_ROUTES, PatchRoute, read_cited_patches
from taxaledger.plans.regional import (
    FAUNA_STATUS_COLUMNS,
    REGION_KEY,
    REGION_LAYER,
    merge_patches,
    read_fauna_cells,
    quarantine_unresolved_patches,
)
from taxaledger.sinks.dataset import Dataset
from taxaledger.sinks.manifest import Manifest
from taxaledger.sinks.ranged_table import ROWS_PER_FILE, RangePartitionedTable
from taxaledger.sources.tables import read_tables

_CHANGE_TYPES = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}


def versioned_regions(
    dataset: Dataset, rows_per_file: int = ROWS_PER_FILE
) -> RangePartitionedTable:
    """Return the dataset's `Region` table, range-partitioned by region and then by taxon."""
    return RangePartitionedTable(dataset, REGION_LAYER, ["region"], rows_per_file)


def publish_red_lists(
    table: RangePartitionedTable,
    register_cells: DataFrame,
    raw_patches: DataFrame,
    taxref: DataFrame,
    dep: DataFrame,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
) -> None:
    """Resolve `raw_patches`, merge them with the register cells and publish the next version."""
    patches = quarantine_unresolved_patches(raw_patches, taxref, table.dataset)
    table.synchronise(merge_patches(register_cells, dep, patches, routes), REGION_KEY)


def build_version_report(
    table: RangePartitionedTable, latest: int | None = None
) -> DataFrame:
    """Return size metrics and change counts per region for all versions, or the `latest` N.

    A region is included if it has rows in that version or the previous one. Only files that differ
    between the two versions are compared.
    """

    def compute_version_metrics(previous: Manifest, current: Manifest) -> DataFrame:
        sizes = current.read(table.folder).selectExpr(
            "region",
            "1 AS row_count",
            " + ".join(f"int({name} IS NOT NULL)" for name in FAUNA_STATUS_COLUMNS)
            + " AS filled_cells",
            " + ".join(
                f"nvl(octet_length({name}), 0L)" for name in FAUNA_STATUS_COLUMNS
            )
            + " text_bytes",
        )
        old_df = previous.read(table.folder, set(previous.files) - set(current.files))
        new_df = current.read(table.folder, set(current.files) - set(previous.files))
        changes = build_change_log(old_df, new_df, REGION_KEY).select(
            "region", "change"
        )
        return union_tables([sizes, changes]).withColumn("version", lit(current.number))

    history = table.history()
    version_pairs = list(zip([Manifest(history[0].schema), *history], history))[
        -(latest or 0) :
    ]
    sums = (
        zeroifnull(F.sum(n)).alias(n)
        for n in ("row_count", "filled_cells", "text_bytes")
    )
    counts = (
        count_if(col("change") == change_type).alias(n)
        for n, change_type in _CHANGE_TYPES.items()
    )
    return (
        union_tables(compute_version_metrics(*pair) for pair in version_pairs)
        .groupBy("version", "region")
        .agg(*sums, *counts)
    )


def republish_fauna_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Publish the merged fauna `Region` as a new version, writing only the files that change.

    Run whenever a region issues a new list. Returns the `build_version_report` result for this
    version.
    """
    table = versioned_regions(Dataset(spark, output_dir), rows_per_file)
    taxref, dep = read_tables(spark, data_dir, "taxref", "dep")
    raw_patches = read_cited_patches(spark, data_dir, routes)
    publish_red_lists(
        table, read_fauna_cells(data_dir, dep, routes), raw_patches, taxref, dep, routes
    )
    return build_version_report(table, latest=1)
