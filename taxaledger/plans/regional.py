"""Regional tables: protection, red-list and indicator statuses per former region and taxon.

These tables are built from the register and are not limited to taxa on the national lists.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_repeat, asc_nulls_last, col, lit

from taxaledger.functions.logic import any_of, first_failure, holds
from taxaledger.functions.statuses import has_status_type
from taxaledger.functions.text import french_sort_keys, labelled
from taxaledger.operators.cells import (
    CellSpec,
    codes,
    aggregate_cells,
    flag,
    remarks,
    collect_sorted_lists,
    status_cells,
)
from taxaledger.operators.frames import blanks_to_null, union_tables
from taxaledger.operators.joins import (
    join_combinations,
    find_hot_taxa,
    skew_aware_join,
    repeat_rows,
)
from taxaledger.operators.territories import expand_to_regions
from taxaledger.plans.patches import (
    STANDARD_ROUTES,
    PatchRoute,
    PatchScope,
    read_cited_patches,
    read_patches,
    is_register_red_list_row,
    resolve_names,
    route_patches,
    patch_for_region,
)
from taxaledger.sinks.bucketed import per_taxon, union_by_taxon
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.schemas import SEASONAL_COLUMNS, YEARLY_COLUMNS
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.vocabulary import (
    ANIMALS,
    DEPARTMENTAL_PROTECTION,
    ZNIEFF_DETERMINANT,
    PLANTS,
    REGIONAL_PROTECTION,
    REGIONAL_RED_LIST,
    REGIONAL_STATUS_TYPES,
)
from taxaledger.workspace import materialize

REGION_LAYER = "Region"
REGION_KEY = ("region", "cd_ref")

_RED_LIST_COLUMNS = (*YEARLY_COLUMNS, *SEASONAL_COLUMNS)
FAUNA_STATUS_COLUMNS = ("pr", "pr_det", *_RED_LIST_COLUMNS, "znieff", "znieff_det")


def region_order() -> list[Column]:
    """Return the output sort keys: region in French alphabetical order, then taxon ID."""
    return [*french_sort_keys("region"), asc_nulls_last("cd_ref")]


def fauna_region_order() -> list[Column]:
    """Return `region_order` plus tiebreakers, since patches can give a taxon multiple rows."""
    return [*region_order(), *map(asc_nulls_last, _RED_LIST_COLUMNS)]


def indicator_cells() -> list[CellSpec]:
    """Return the cell specs for the indicator flag and its remarks.

    Remarks are deduplicated because they recur at several territory levels.
    """
    is_indicator = has_status_type(ZNIEFF_DETERMINANT)
    return [
        flag("znieff", is_indicator),
        remarks("znieff_det", is_indicator, " ; ", distinct=True),
    ]


def department_cells() -> list[CellSpec]:
    """Return the cell specs for the `codes` and `remarks` of a taxon's departmental protection."""
    is_protection = has_status_type(DEPARTMENTAL_PROTECTION)
    return [codes("codes", is_protection, " , "), remarks("remarks", is_protection)]


def department_rows(statuses_df: DataFrame, dep: DataFrame) -> DataFrame:
    """Expand departmental protections to their regions, once per matching department lookup row."""
    expanded_df = expand_to_regions(statuses_df, dep, DEPARTMENTAL_PROTECTION)
    return repeat_rows(expanded_df, col("department_rows"))


def department_labels(
    statuses_df: DataFrame, dep: DataFrame, hot_taxa: Sequence[int | None] | None = None
) -> DataFrame:
    """Build a `label` ('department : codes') for each region, department and protected taxon."""
    keys = [*REGION_KEY, "lb_adm_tr", "name_rank"]
    protections_df = department_rows(statuses_df, dep)
    departments_df = aggregate_cells(
        protections_df, keys, department_cells(), "status_rows", hot_taxa
    )
    return departments_df.withColumn("label", labelled("lb_adm_tr", "codes"))


def department_statuses(
    statuses_df: DataFrame,
    dep: DataFrame,
    as_written: bool = False,
    hot_taxa: Sequence[int | None] | None = None,
) -> DataFrame:
    """Reshape `department_labels` into regional register rows, ranked by department name.

    This lets one aggregation build both departmental and regional cells without an outer join.
    """
    repeat_count = col("status_rows").cast("int") if as_written else lit(1)
    return department_labels(statuses_df, dep, hot_taxa).select(
        *REGION_KEY,
        lit(DEPARTMENTAL_PROTECTION).alias("lb_type_statut"),
        col("name_rank").alias("ord"),
        array_join(array_repeat("label", repeat_count), ", ").alias("code_statut"),
        array_join(array_repeat("remarks", repeat_count), ", ").alias("rq_statut"),
    )


def flora_cells() -> list[CellSpec]:
    """Return the cell specs for the flora `Region` table."""
    return [
        *status_cells("pr", has_status_type(REGIONAL_PROTECTION)),
        *status_cells("lrr", has_status_type(REGIONAL_RED_LIST)),
        *status_cells("pd", has_status_type(DEPARTMENTAL_PROTECTION)),
        *indicator_cells(),
    ]


def build_flora_regions(
    bdc: DataFrame, dep: DataFrame, as_written: bool = False
) -> DataFrame:
    """Aggregate plant statuses per region, including departmental protections.

    `as_written` reproduces earlier publications, which repeated a department's label and remarks
    once for each of its rows.
    """
    plants_df = bdc.filter(col("regne") == PLANTS)
    regional_df = expand_to_regions(plants_df, dep, *REGIONAL_STATUS_TYPES)
    hot_taxa = find_hot_taxa(plants_df)
    statuses_df = union_by_taxon(
        [regional_df, department_statuses(plants_df, dep, as_written, hot_taxa)]
    )
    return blanks_to_null(
        aggregate_cells(statuses_df, REGION_KEY, flora_cells(), frequent=hot_taxa)
    )


def fauna_rows(
    bdc: DataFrame,
    dep: DataFrame,
    routes: Sequence[PatchRoute] = (),
    as_written: bool = False,
) -> DataFrame:
    """Expand animal statuses to their regions and flag which red list each row populates."""
    animals_df = expand_to_regions(
        bdc.filter(col("regne") == ANIMALS), dep, *REGIONAL_STATUS_TYPES
    )
    show_red_list = (
        patch_for_region(routes, PatchScope.BIRDS).isNotNull()
        if as_written
        else lit(True)
    )
    return animals_df.withColumns(
        {
            "shown": show_red_list,
            "yearly": is_register_red_list_row(routes, PatchScope.LAND_VERTEBRATES)
            & show_red_list,
            "breeding": is_register_red_list_row(routes, PatchScope.BIRDS)
            & show_red_list,
            "patched": holds(any_of(route.reaches() for route in routes)),
        }
    )


def fauna_cells() -> list[CellSpec]:
    """Return the cell specs used to aggregate `fauna_rows`."""
    return [
        codes("pr", has_status_type(REGIONAL_PROTECTION)),
        remarks("pr_det", has_status_type(REGIONAL_PROTECTION), " , "),
        *status_cells("lrr", col("yearly")),
        *status_cells("lrr_n", col("breeding")),
        *indicator_cells(),
    ]


def fauna_register_cells(
    bdc: DataFrame,
    dep: DataFrame,
    routes: Sequence[PatchRoute],
    as_written: bool = False,
) -> DataFrame:
    """Aggregate register statuses per region and animal, flagging regions that are `patched`."""
    animals_df = fauna_rows(bdc, dep, routes, as_written)
    cell_specs = fauna_cells()
    if as_written:
        # Never published; this cell only ensures that taxa with hidden red-list statuses get a row.
        cell_specs.append(
            flag("hidden_red_list", has_status_type(REGIONAL_RED_LIST) & ~col("shown"))
        )
    hot_taxa = find_hot_taxa(bdc.filter(col("regne") == ANIMALS))
    cells_df = aggregate_cells(
        animals_df, [*REGION_KEY, "patched"], cell_specs, frequent=hot_taxa
    )

    patch_only_columns = [
        name for name in _RED_LIST_COLUMNS if name not in cells_df.columns
    ]
    cells_df = cells_df.withColumns(
        dict.fromkeys(patch_only_columns, lit(None).cast("string"))
    )
    return cells_df.select(*REGION_KEY, *FAUNA_STATUS_COLUMNS, "patched")


def read_fauna_cells(
    data_dir: str,
    dep: DataFrame,
    routes: Sequence[PatchRoute],
    as_written: bool = False,
) -> DataFrame:
    """Build `fauna_register_cells` from `data_dir`, using the taxon-bucketed layout if present."""
    build = partial(fauna_register_cells, dep=dep, routes=routes, as_written=as_written)
    return per_taxon(build, dep.sparkSession, data_dir, ANIMALS, "bdc")


def quarantine_unresolved_patches(
    raw_patches: DataFrame, taxref: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the patch rows that resolve to a taxon.

    Unresolved rows are written to `patch_quarantine` with the reason.
    """
    names_df = taxref.selectExpr("cd_nom", "cd_ref", "true AS known")
    reason = first_failure(
        {
            "unusable_id": col("cd_nom").isNotNull(),
            "unknown_name": col("known"),
            "no_accepted_name": col("cd_ref").isNotNull(),
        }
    )
    patches = materialize(
        skew_aware_join(raw_patches, names_df, "cd_nom").withColumn("reason", reason),
        "cited",
    )
    dataset.replace(
        "patch_quarantine", patches.dropna(subset="reason").drop(*names_df.columns)
    )
    return patches.filter("reason IS NULL")


def route_patches_by_scope(
    patches: DataFrame, dep: DataFrame, routes: Sequence[PatchRoute]
) -> list[DataFrame]:
    """Expand resolved patches to their regions, returning one DataFrame per scope in `routes`.

    The patches are materialized first so that name resolution runs only once.
    """
    materialized_df = materialize(patches, "patches")
    return [
        route_patches(materialized_df, dep, routes, scope).select(
            *REGION_KEY, *scope.value
        )
        for scope in dict.fromkeys(route.scope for route in routes)
    ]


def build_fauna_regions(
    bdc: DataFrame,
    dep: DataFrame,
    patches: DataFrame | None = None,
    routes: Sequence[PatchRoute] = (),
    as_written: bool = False,
) -> DataFrame:
    """Build regional animal statuses, overriding red lists with resolved `patches` per `routes`.

    Patch rows are not deduplicated, so a taxon cited twice has multiple rows, and names missing
    from the taxonomy share a null `cd_ref`. Regions without a patch skip the join.

    `as_written` reproduces earlier publications, in which regions without a bird patch kept a row
    for every red-listed taxon but left its red-list columns empty.
    """
    return add_patches(
        fauna_register_cells(bdc, dep, routes, as_written), dep, patches, routes
    )


def add_patches(
    cells_df: DataFrame,
    dep: DataFrame,
    patches: DataFrame | None,
    routes: Sequence[PatchRoute],
) -> DataFrame:
    """Join register cells to patch rows on region and taxon, producing one row per combination."""
    if routes:
        patched_df = join_combinations(
            cells_df.filter("patched"),
            route_patches_by_scope(patches, dep, routes),
            REGION_KEY,
        )
        cells_df = cells_df.filter("NOT patched").unionByName(patched_df)
    return blanks_to_null(cells_df.drop("patched"))


def merge_fauna_regions(
    bdc: DataFrame, dep: DataFrame, patches: DataFrame, routes: Sequence[PatchRoute]
) -> DataFrame:
    """Like `build_fauna_regions`, but merge distinct values into one row per region and taxon."""
    return merge_patches(fauna_register_cells(bdc, dep, routes), dep, patches, routes)


def merge_patches(
    cells_df: DataFrame,
    dep: DataFrame,
    patches: DataFrame,
    routes: Sequence[PatchRoute],
) -> DataFrame:
    """Merge register cells and patch rows, concatenating distinct values per region and taxon."""
    combined_df = blanks_to_null(
        union_tables(
            [cells_df.filter("patched"), *route_patches_by_scope(patches, dep, routes)]
        )
    )
    columns = {name: name for name in FAUNA_STATUS_COLUMNS}
    aggregated_df = collect_sorted_lists(
        combined_df, REGION_KEY, columns, frequent=find_hot_taxa(patches)
    )
    merged_df = aggregated_df.withColumns(
        {name: array_join(name, ", ") for name in FAUNA_STATUS_COLUMNS}
    )
    return blanks_to_null(
        cells_df.filter("NOT patched").drop("patched").unionByName(merged_df)
    )


def fauna_regional_statuses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
    as_written: bool = False,
) -> DataFrame:
    """Publish animal statuses per former region as the fauna dataset's `Region` table and CSV."""
    regional_df = _fauna_regions(spark, data_dir, routes, as_written)
    return Dataset(spark, output_dir).publish(
        REGION_LAYER, regional_df, fauna_region_order()
    )


def fauna_regional_merged_patches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
) -> DataFrame:
    """Publish the fauna `Region` table with patch rows merged into one row per region and taxon.

    Patch rows that do not resolve to a taxon are written to `patch_quarantine` with the reason.
    """
    taxref, dep = read_tables(spark, data_dir, "taxref", "dep")
    dataset = Dataset(spark, output_dir)
    patches = quarantine_unresolved_patches(
        read_cited_patches(spark, data_dir, routes), taxref, dataset
    )
    regional_df = merge_patches(
        read_fauna_cells(data_dir, dep, routes), dep, patches, routes
    )
    return dataset.publish(REGION_LAYER, regional_df, region_order())


def fauna_regional_without_patches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fauna `Region` table from the register only, for use once patches are retired."""
    return fauna_regional_statuses(spark, data_dir, output_dir, routes=())


def fauna_regional_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy fauna `Region` table for reconciliation with earlier publications."""
    return _fauna_regions(spark, data_dir, STANDARD_ROUTES, as_written=True)


def flora_regional_statuses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_written: bool = False,
) -> DataFrame:
    """Publish plant statuses per former region as the flora dataset's `Region` table and CSV."""
    build = partial(build_flora_regions, dep=read_table(spark, data_dir, "dep"))
    regional_df = per_taxon(
        partial(build, as_written=as_written), spark, data_dir, PLANTS, "bdc"
    )
    return Dataset(spark, output_dir).publish(REGION_LAYER, regional_df, region_order())


def flora_regional_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy flora `Region` table for reconciliation with earlier publications."""
    return build_flora_regions(
        *read_tables(spark, data_dir, "bdc", "dep"), as_written=True
    )


def _fauna_regions(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute], as_written: bool
) -> DataFrame:
    dep = read_table(spark, data_dir, "dep")
    patches = None
    if routes:
        raw_patches = read_patches(spark, data_dir, routes)
        patches = resolve_names(raw_patches, read_table(spark, data_dir, "taxref"))
    return add_patches(
        read_fauna_cells(data_dir, dep, routes, as_written), dep, patches, routes
    )
