"""Incremental updates to the flora `Region` table from status notices between releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taxaledger.functions.statuses import STATUS_KEY, has_status_type, sets_status
from taxaledger.operators.joins import skew_aware_join
from taxaledger.plans.notices import select_winning_notices
from taxaledger.plans.regional import REGION_LAYER, build_flora_regions, region_order
from taxaledger.sinks.dataset import Dataset
from taxaledger.sinks.ranged_table import ROWS_PER_FILE, RangePartitionedTable
from taxaledger.sources.tables import read_tables
from taxaledger.streaming.feeds import (
    bind_release,
    process_available_batches,
    replay_archive,
)
from taxaledger.vocabulary import LOCAL_STATUS_TYPES, PLANTS
from taxaledger.workspace import materialize

# Dataset subdirectory for the streaming checkpoint and the active statuses.
LIVE = "live"

# Added to a notice's ID so that it sorts after every release row in source order.
_NOTICE_ORDER_OFFSET = 2**64


def maintain_flora_regions(
    notices: DataFrame,
    bdc: DataFrame,
    taxref: DataFrame,
    dep: DataFrame,
    dataset: Dataset,
    rows_per_file: int = ROWS_PER_FILE,
) -> RangePartitionedTable:
    """Publish the `Region` table from the release, then a new version for each batch of notices.

    Each batch updates the active statuses and rebuilds the affected taxa, reading and writing only
    the files that contain them. Replaying a batch after an interruption is idempotent. A dataset
    is bound to one release; a later call with different source files raises ValueError.
    """
    live_dataset = dataset / LIVE
    bind_release(live_dataset, bdc, taxref, dep)
    statuses = RangePartitionedTable(
        live_dataset, "statuses", rows_per_file=rows_per_file
    )
    region_table = RangePartitionedTable(
        dataset, REGION_LAYER, rows_per_file=rows_per_file
    )
    if statuses.manifest() is None:
        region_table.write(build_flora_regions(bdc, dep))
        statuses.write(_local_plant_statuses(bdc, "ord"))
    elif region_table.manifest() is None:
        region_table.write(build_flora_regions(statuses.read(), dep))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_notices = materialize(batch_df, "winners")
        kingdoms = taxref.selectExpr("cd_nom AS cd_ref", "regne")
        upserts = skew_aware_join(
            latest_notices.filter(sets_status()), kingdoms, "cd_ref"
        )
        order_expr = f"update_id + {_NOTICE_ORDER_OFFSET}BD"
        statuses.replace(
            latest_notices.select(*STATUS_KEY),
            _local_plant_statuses(upserts, order_expr),
        )
        affected_taxa = latest_notices.select("cd_ref")
        active_statuses = materialize(statuses.read(among=affected_taxa), "in-force")
        region_table.replace(affected_taxa, build_flora_regions(active_statuses, dep))

    process_available_batches(
        select_winning_notices(notices.filter(has_status_type(*LOCAL_STATUS_TYPES))),
        live_dataset,
        write_batch,
    )
    return region_table


def stream_refresh_publication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Stream the archived notices into the published flora `Region` table and export the result."""
    dataset = Dataset(spark, output_dir)
    notices = replay_archive(data_dir, "status_updates", dataset / LIVE)
    sources = read_tables(spark, data_dir, "bdc", "taxref", "dep")
    region_df = maintain_flora_regions(notices, *sources, dataset, rows_per_file).read()
    dataset.export(REGION_LAYER, region_df, region_order())
    return region_df


def _local_plant_statuses(df: DataFrame, order_expr: str) -> DataFrame:
    plants = df.filter((col("regne") == PLANTS) & has_status_type(*LOCAL_STATUS_TYPES))
    order_column = f"CAST({order_expr} AS decimal(20, 0)) AS ord"
    return plants.selectExpr(
        *STATUS_KEY, "regne", "code_statut", "rq_statut", order_column
    )
