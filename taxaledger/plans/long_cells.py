"""Publish the register's cells in size-limited parts to avoid oversized values for any taxon."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from taxaledger.functions.text import labelled
from taxaledger.operators.cell_parts import (
    PART_LENGTH,
    build_cell_pieces,
    split_into_parts,
)
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.territories import expand_to_regions
from taxaledger.plans.checklists import FAUNA, FLORA, Checklist
from taxaledger.plans.national import LIST_LAYER, list_cells
from taxaledger.plans.regional import (
    REGION_KEY,
    REGION_LAYER,
    department_cells,
    department_rows,
    fauna_cells,
    fauna_rows,
    flora_cells,
)
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_tables
from taxaledger.vocabulary import PLANTS, REGIONAL_STATUS_TYPES
from taxaledger.workspace import run_concurrently

PARTS_TABLE = "cell_parts"

_CELL_KEY = ("dataset", "layer", *REGION_KEY, "column_name")
# Number of sort positions reserved for each department's parts within a cell.
_PARTS_PER_DEPARTMENT = 2**40


def list_pieces(taxref: DataFrame, bdc: DataFrame, checklist: Checklist) -> DataFrame:
    """Build the cell pieces from the register for the taxa on a national list."""
    taxa = checklist.taxa(taxref).select("cd_ref")
    statuses = skew_aware_join(
        bdc.filter(checklist.takes_status()), taxa, "cd_ref", "left_semi"
    )
    return build_cell_pieces(statuses, ["cd_ref"], list_cells(checklist))


def fauna_region_pieces(bdc: DataFrame, dep: DataFrame) -> DataFrame:
    """Build the cell pieces for the fauna `Region` layer, without applying patches."""
    return build_cell_pieces(fauna_rows(bdc, dep), REGION_KEY, fauna_cells())


def flora_region_pieces(bdc: DataFrame, dep: DataFrame) -> DataFrame:
    """Build the cell pieces for the flora `Region` layer.

    Departmental protection is a nested list. Each department's list is first split into parts,
    which are appended to the department label without a separator.
    """
    plants = bdc.filter(col("regne") == PLANTS)
    statuses = department_rows(plants, dep)
    keys = [*REGION_KEY, "lb_adm_tr", "name_rank"]
    labels = statuses.select(
        *keys, lit(0).alias("part_no"), lit("codes").alias("column_name")
    )
    labels = labels.distinct().withColumn("part_text", labelled("lb_adm_tr", lit("")))
    department_parts = union_tables(
        [
            labels,
            split_into_parts(build_cell_pieces(statuses, keys, department_cells())),
        ]
    )

    is_code = col("column_name") == "codes"
    separator = ", "
    is_first_part = col("part_no") == when(is_code, 0).otherwise(1)
    department_pieces = department_parts.select(
        *REGION_KEY,
        when(is_code, "pd").otherwise("pd_det").alias("column_name"),
        (col("name_rank") * _PARTS_PER_DEPARTMENT + col("part_no")).alias("ord"),
        concat(when(is_first_part, separator).otherwise(""), "part_text").alias("text"),
        lit(len(separator)).alias("lead"),
    )
    regional_statuses = expand_to_regions(plants, dep, *REGIONAL_STATUS_TYPES)
    return union_tables(
        [
            build_cell_pieces(regional_statuses, REGION_KEY, flora_cells()),
            department_pieces,
        ]
    )


def status_cell_parts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = PART_LENGTH,
) -> DataFrame:
    """Publish each status cell derived from the register as ordered parts of `length` characters.

    Cells are keyed by `dataset` (fauna or flora), `layer`, `region` (null in `Liste`), `cd_ref` and
    `column_name`. Concatenating the parts in `part_no` order reconstructs the cell exactly. Cells
    from the bird lists and patches are excluded.
    """
    taxref, bdc, dep = read_tables(spark, data_dir, "taxref", "bdc", "dep")
    layer_builders = {
        ("fauna", LIST_LAYER): partial(list_pieces, taxref, bdc, FAUNA),
        ("flora", LIST_LAYER): partial(list_pieces, taxref, bdc, FLORA),
        ("fauna", REGION_LAYER): partial(fauna_region_pieces, bdc, dep),
        ("flora", REGION_LAYER): partial(flora_region_pieces, bdc, dep),
    }
    pieces = union_tables(
        df.withColumns({"dataset": lit(dataset), "layer": lit(layer)})
        for (dataset, layer), df in zip(
            layer_builders, run_concurrently(spark, *layer_builders.values())
        )
    )
    parts = split_into_parts(pieces, length).select(*_CELL_KEY, "part_no", "part_text")
    return Dataset(spark, output_dir).replace(PARTS_TABLE, parts, ["dataset", "layer"])
