"""Incremental updates to published cells from register rows that may arrive out of order.

Cells are aggregated in source order rather than arrival order, so late rows are never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from taxaledger.functions.logic import any_of
from taxaledger.functions.statuses import has_status_type
from taxaledger.functions.text import blank_to_null
from taxaledger.operators.cells import CellSpec, codes, aggregate_cells, flag, remarks
from taxaledger.operators.territories import expand_to_regions
from taxaledger.plans.checklists import FAUNA, FLORA
from taxaledger.plans.national import national_statuses
from taxaledger.plans.regional import indicator_cells
from taxaledger.sinks.dataset import Dataset
from taxaledger.sinks.ranged_table import ROWS_PER_FILE, RangePartitionedTable
from taxaledger.sources.tables import read_table
from taxaledger.streaming.feeds import process_available_batches, replay_archive
from taxaledger.streaming.tables import UpsertTable
from taxaledger.vocabulary import (
    ANIMALS,
    BIRDS_DIRECTIVE,
    HABITATS_DIRECTIVE,
    ZNIEFF_DETERMINANT,
    PLANTS,
)
from taxaledger.workspace import materialize


def maintain_cells(
    stream: DataFrame,
    keys: Sequence[str],
    cell_specs: Sequence[CellSpec],
    dataset: Dataset,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    rows_per_file: int = ROWS_PER_FILE,
) -> UpsertTable:
    """Maintain the `cells` table: the stream aggregated by `keys`, with a `status_rows` count.

    The query is stateless. Each batch is merged into the `rows` table, whose files are sorted by
    taxon, and the affected keys are re-aggregated from the files that contain them. The amount of
    data read therefore depends on the batch's taxa, not on the number of earlier batches.
    """
    history = RangePartitionedTable(dataset, "rows", rows_per_file=rows_per_file)
    cells_table = UpsertTable(dataset / "cells", keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df, batch_id)
        affected_rows = history.read(
            among=materialize(batch_df.select(*keys).distinct(), "touched")
        )
        cells_table.write(
            postprocess(
                aggregate_cells(affected_rows, keys, cell_specs, "status_rows")
            ),
            batch_id,
        )

    process_available_batches(stream, dataset, write_batch)
    return cells_table


def maintain_national_statuses(
    register: DataFrame, dataset: Dataset, rows_per_file: int = ROWS_PER_FILE
) -> UpsertTable:
    """Maintain the codes and remarks of each national status of animals and plants."""
    is_national_status = any_of(
        checklist.takes_status() & any_of(national_statuses(checklist).values())
        for checklist in (FAUNA, FLORA)
    )
    keys = ["regne", "cd_ref", "lb_type_statut"]
    match_all = lit(True)
    is_directive = has_status_type(HABITATS_DIRECTIVE, BIRDS_DIRECTIVE)
    cell_specs = [
        flag("held", match_all),
        codes("all_codes", ~is_directive),
        codes("annexes", is_directive, distinct=True),
        remarks("remarks", match_all),
    ]

    def format_output(df: DataFrame) -> DataFrame:
        status_codes = blank_to_null(coalesce("all_codes", "annexes"))
        return df.select(*keys, status_codes.alias("codes"), "remarks", "status_rows")

    statuses = register.filter(is_national_status & col("cd_ref").isNotNull())
    projected = statuses.select(*keys, "ord", "code_statut", "rq_statut")
    return maintain_cells(
        projected, keys, cell_specs, dataset, format_output, rows_per_file
    )


def maintain_indicator_lists(
    register: DataFrame,
    dep: DataFrame,
    dataset: Dataset,
    rows_per_file: int = ROWS_PER_FILE,
) -> UpsertTable:
    """Maintain each region's indicator animals and plants, from rows of all territory levels."""
    statuses = expand_to_regions(
        register.filter(col("regne").isin(ANIMALS, PLANTS)), dep, ZNIEFF_DETERMINANT
    )
    keys = ["region", "regne", "cd_ref"]
    projected = statuses.select(*keys, "ord", "lb_type_statut", "rq_statut")
    return maintain_cells(
        projected, keys, indicator_cells(), dataset, rows_per_file=rows_per_file
    )


def stream_national_statuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the national status cells by streaming the archived register."""
    dataset = Dataset(spark, output_dir) / "national_statuses"
    return maintain_national_statuses(
        replay_archive(data_dir, "bdc", dataset), dataset
    ).read()


def stream_znieff_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the regional indicator lists by streaming the archived register."""
    dataset = Dataset(spark, output_dir) / "indicator_lists"
    dep = read_table(spark, data_dir, "dep")
    return maintain_indicator_lists(
        replay_archive(data_dir, "bdc", dataset), dep, dataset
    ).read()
