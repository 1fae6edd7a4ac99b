"""Build the national lists: taxa with their national protection, red-list and directive statuses.

Every status has two columns: `x` lists its codes and `x_det` its remarks, in source order. These
values are unbounded in size, so cells are never broadcast. They are already partitioned by taxon,
so only the taxa side of the join is shuffled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from taxaledger.functions.statuses import has_status_type
from taxaledger.operators.cells import CellSpec, aggregate_cells, status_cells
from taxaledger.operators.frames import blanks_to_null
from taxaledger.operators.joins import shuffle_join
from taxaledger.plans.checklists import FAUNA, FLORA, Checklist
from taxaledger.sinks.bucketed import per_taxon
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_table
from taxaledger.vocabulary import (
    ANIMALS,
    BIRDS,
    BIRDS_DIRECTIVE,
    HABITATS_DIRECTIVE,
    NATIONAL_PROTECTION,
    NATIONAL_RED_LIST,
    POPULATION,
    SEASONS,
)

LIST_LAYER = "Liste"

# Directives are recorded once per territory, so their annex codes are deduplicated.
DIRECTIVE_COLUMNS = ("dh", "do")

NAME_COLUMNS = (
    "cd_ref",
    "lb_nom",
    "nom_complet",
    "nom_vern",
    "classe",
    "ordre",
    "famille",
)


def national_types(checklist: Checklist) -> dict[str, str]:
    """Map each status column populated from the register to its status type."""
    types = {
        "pn": NATIONAL_PROTECTION,
        "lrn": NATIONAL_RED_LIST,
        "dh": HABITATS_DIRECTIVE,
    }
    return {**types, "do": BIRDS_DIRECTIVE} if checklist.kingdom == ANIMALS else types


def national_statuses(checklist: Checklist) -> dict[str, Column]:
    """Map each status column populated from the register to its filter condition."""
    conditions = {
        name: has_status_type(status)
        for name, status in national_types(checklist).items()
    }
    if checklist.kingdom == ANIMALS:
        # The register does not distinguish seasons, so bird red lists come from `lrn_birds`.
        conditions["lrn"] &= col("classe") != BIRDS
    return conditions


def list_cells(checklist: Checklist) -> list[CellSpec]:
    """Return the specs of the checklist's cells that are populated from the register."""
    cells = []
    for name, condition in national_statuses(checklist).items():
        cells += status_cells(name, condition, distinct_codes=name in DIRECTIVE_COLUMNS)
    return cells


def national_cells(bdc: DataFrame, checklist: Checklist) -> DataFrame:
    """Aggregate the register into one row per taxon with the checklist's status cells."""
    return aggregate_cells(
        bdc.filter(checklist.takes_status()), ["cd_ref"], list_cells(checklist)
    )


def whole_taxon_assessments(lrn_birds: DataFrame) -> DataFrame:
    """Filter the bird red lists to taxon-level assessments, excluding population-level ones."""
    return lrn_birds.filter(col("rang") != POPULATION)


def seasonal_cells(lrn_birds: DataFrame) -> DataFrame:
    """Return one row per bird taxon with its codes and criteria for each season.

    Blank criteria are kept so that criteria and codes stay aligned by position.
    """
    cells = [
        CellSpec(
            f"lrn_{season.lower()}{suffix}", source_column, col("season") == season
        )
        for season in SEASONS
        for suffix, source_column in (("", "statut"), ("_det", "criteres"))
    ]
    return aggregate_cells(whole_taxon_assessments(lrn_birds), ["cd_ref"], cells)


def build_fauna_list(
    taxref: DataFrame,
    bdc: DataFrame,
    lrn_birds: DataFrame,
    checklist: Checklist = FAUNA,
) -> DataFrame:
    """Build the fauna list with groups, national statuses and seasonal bird red lists."""
    seasonal_statuses = seasonal_cells(lrn_birds)
    with_seasons = shuffle_join(checklist.taxa(taxref), seasonal_statuses, "cd_ref")
    with_statuses = shuffle_join(with_seasons, national_cells(bdc, checklist), "cd_ref")
    red_list_columns = ["lrn", "lrn_det", *seasonal_statuses.drop("cd_ref").columns]
    status_columns = ["pn", "pn_det", *red_list_columns, "dh", "dh_det", "do", "do_det"]
    return blanks_to_null(
        with_statuses.select("groupe", *NAME_COLUMNS, *status_columns)
    )


def build_flora_list(
    taxref: DataFrame, bdc: DataFrame, checklist: Checklist = FLORA
) -> DataFrame:
    """Build the flora list with national statuses."""
    taxa = checklist.taxa(taxref).select(*NAME_COLUMNS)
    return blanks_to_null(shuffle_join(taxa, national_cells(bdc, checklist), "cd_ref"))


def fauna_national_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the national list of animals as the `Liste` table and CSV of the fauna dataset."""
    build_list = partial(
        build_fauna_list, lrn_birds=read_table(spark, data_dir, "lrn_birds")
    )
    animals = per_taxon(build_list, spark, data_dir, FAUNA.kingdom, "taxref", "bdc")
    return Dataset(spark, output_dir).publish(LIST_LAYER, animals, FAUNA.order())


def flora_national_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the national list of plants as the `Liste` table and CSV of the flora dataset."""
    plants = per_taxon(
        build_flora_list, spark, data_dir, FLORA.kingdom, "taxref", "bdc"
    )
    return Dataset(spark, output_dir).publish(LIST_LAYER, plants, FLORA.order())
