"""Intermediate DataFrames of the publication jobs, exposed step by step for debugging.

Use these to find the step that introduced or dropped an unexpected published value. Each one
reuses the same rule or operator as the publication job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from taxaledger.functions.logic import any_of, if_else
from taxaledger.functions.numbers import parse_double, parse_whole_number
from taxaledger.functions.statuses import is_mainland, has_status_type
from taxaledger.functions.taxa import field_group, is_accepted
from taxaledger.functions.text import is_present, labelled
from taxaledger.operators.cells import (
    CellSpec,
    codes,
    aggregate_cells,
    flag,
    status_cells,
)
from taxaledger.operators.frames import blanks_to_null, union_tables
from taxaledger.operators.joins import null_safe_full_join, shuffle_join
from taxaledger.operators.territories import regions, expand_to_regions
from taxaledger.plans.checklists import FAUNA, FLORA
from taxaledger.plans.ingest import parse_patches
from taxaledger.plans.national import (
    NAME_COLUMNS,
    national_cells,
    national_statuses,
    whole_taxon_assessments,
)
from taxaledger.plans.patches import (
    STANDARD_ROUTES,
    PatchScope,
    outside_patched_classes,
    read_patches,
    is_register_red_list_row,
    resolve_names,
    route_patches,
)
from taxaledger.plans.regional import (
    REGION_KEY,
    department_labels,
    department_statuses,
    indicator_cells,
)
from taxaledger.plans.territory_reports import region_members, with_region_names
from taxaledger.sources.delivery import Delivery
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.vocabulary import (
    ANIMALS,
    DEPARTMENTAL_PROTECTION,
    HABITATS_DIRECTIVE,
    ZNIEFF_DETERMINANT,
    NATIONAL_PROTECTION,
    REGIONAL_PROTECTION,
    REGIONAL_RED_LIST,
)

# Taxon filters.


def accepted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxonomy with synonyms filtered out."""
    return read_table(spark, data_dir, "taxref").filter(is_accepted())


def names_of_listed_rank_and_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that pass the flora list's rank and presence filters."""
    predicates = FLORA.tests()
    return read_table(spark, data_dir, "taxref").filter(
        predicates["rank"] & predicates["presence"]
    )


def field_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field group of each name, or null if no rule matches."""
    return read_table(spark, data_dir, "taxref").select(
        "cd_nom", field_group().alias("groupe")
    )


def listed_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals that pass the selection rules and have a field group."""
    return FAUNA.taxa(read_table(spark, data_dir, "taxref")).select(
        "groupe", *NAME_COLUMNS
    )


def listed_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name columns of the plants that pass the selection rules."""
    return FLORA.taxa(read_table(spark, data_dir, "taxref")).select(*NAME_COLUMNS)


def taxonomy_without_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxonomy as published, with empty strings converted to null."""
    return blanks_to_null(read_table(spark, data_dir, "taxref"))


# Status filters.


def animal_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows used as input to the fauna regional table."""
    return read_table(spark, data_dir, "bdc").filter(col("regne") == ANIMALS)


def fauna_national_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows that can populate a cell of the fauna national list."""
    is_national_status = any_of(national_statuses(FAUNA).values())
    return read_table(spark, data_dir, "bdc").filter(
        FAUNA.takes_status() & is_national_status
    )


def statuses_outside_patched_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows whose class is missing or not covered by a regional patch."""
    return read_table(spark, data_dir, "bdc").filter(outside_patched_classes())


def bird_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published national bird assessments: those with a rank other than population."""
    return whole_taxon_assessments(read_table(spark, data_dir, "lrn_birds"))


def status_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each register row as mainland-wide or other, or null if it has no territory."""
    coverage = if_else(is_mainland(), "mainland", "other")
    return read_table(spark, data_dir, "bdc").select("ord", coverage.alias("reach"))


def remark_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each register row has a remark to publish."""
    has_remark = is_present("rq_statut").alias("has_remark")
    return read_table(spark, data_dir, "bdc").select("ord", has_remark)


# National aggregations.


def protection_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate national protection codes per taxon in source order, with duplicates and nulls."""
    return _aggregate_per_taxon(
        spark, data_dir, codes("pn", has_status_type(NATIONAL_PROTECTION))
    )


def protection_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-empty remarks per protected taxon in source order (empty string if none)."""
    cell_specs = status_cells("pn", has_status_type(NATIONAL_PROTECTION))
    return _aggregate_per_taxon(spark, data_dir, *cell_specs).drop("pn").fillna("")


def habitats_annexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct Habitats Directive codes per taxon, in order of first occurrence."""
    return _aggregate_per_taxon(
        spark, data_dir, codes("dh", has_status_type(HABITATS_DIRECTIVE), distinct=True)
    )


def plants_with_raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed plant to its national cells, before empty cells are converted to null."""
    taxref, bdc = read_tables(spark, data_dir, "taxref", "bdc")
    plants_df = FLORA.taxa(taxref).select("cd_ref", "lb_nom")
    return shuffle_join(plants_df, national_cells(bdc, FLORA), "cd_ref")


# Mapping statuses to the territory hierarchy.


def former_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the former regions for which statuses are published."""
    return current_regions(spark, data_dir).select("region")


def current_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former region to its current region."""
    return regions(read_table(spark, data_dir, "dep"))


def region_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments of each former region."""
    return region_members(read_table(spark, data_dir, "dep"))


def regional_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's protection and red-list rows, matched on its former or current name."""
    statuses_df = _read_regional_statuses(
        spark, data_dir, REGIONAL_PROTECTION, REGIONAL_RED_LIST
    )
    return statuses_df.select(*REGION_KEY, "ord", "lb_type_statut", "lb_adm_tr")


def indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's ZNIEFF indicator rows, including those of its departments."""
    return _read_regional_statuses(spark, data_dir, ZNIEFF_DETERMINANT).select(
        *REGION_KEY, "ord", "lb_adm_tr"
    )


def departmental_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departmental protection rows with both region names (null for unknown departments)."""
    bdc, dep = read_tables(spark, data_dir, "bdc", "dep")
    protection_df = with_region_names(
        bdc.filter(has_status_type(DEPARTMENTAL_PROTECTION)), dep
    )
    return protection_df.select("ord", "cd_ref", "lb_adm_tr", "anc_reg", "reg")


# Regional aggregations.


def territory_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 'territory : code' label of each register row, before aggregation."""
    label = labelled("lb_adm_tr", "code_statut").alias("label")
    return read_table(spark, data_dir, "bdc").select("ord", label)


def labels_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protection label and remarks per region, department and taxon."""
    labels_df = department_labels(*read_tables(spark, data_dir, "bdc", "dep"))
    return labels_df.select(*REGION_KEY, "lb_adm_tr", "label", "remarks", "status_rows")


def labels_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departmental labels and remarks per region and taxon, in department name order."""
    statuses_df = department_statuses(*read_tables(spark, data_dir, "bdc", "dep"))
    return aggregate_cells(statuses_df, REGION_KEY, status_cells("pd", lit(True)))


def indicator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each region and taxon that has a ZNIEFF indicator row, regardless of its code."""
    return aggregate_cells(
        _read_regional_statuses(spark, data_dir, ZNIEFF_DETERMINANT),
        REGION_KEY,
        [flag("znieff", lit(True))],
    )


def indicator_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct remarks per indicator taxon across territories (empty string if none)."""
    return (
        _aggregate_per_taxon(spark, data_dir, *indicator_cells())
        .drop("znieff")
        .fillna("")
    )


def protection_beside_red_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the regional protection and red-list codes on region and taxon."""
    protection_df, red_list_df = (
        aggregate_cells(
            _read_regional_statuses(spark, data_dir, status_type),
            REGION_KEY,
            [codes(name, lit(True))],
        )
        for name, status_type in (
            ("pr", REGIONAL_PROTECTION),
            ("lrr", REGIONAL_RED_LIST),
        )
    )
    return null_safe_full_join(protection_df, red_list_df, REGION_KEY)


# Applying patches.


def untrimmed_patch_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the raw PACA bird patch, the only file whose whitespace is not trimmed."""
    kinds = ["lrr_paca_birds"]
    return parse_patches(Delivery.open(spark, input_dir, kinds), kinds)


def cited_id_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each string id of the PACA bird patch into `number` and, if an integer, `name_id`."""
    patch_df = read_table(spark, data_dir, "lrr_paca_birds")
    number = parse_double("cd_nom")
    name_id = parse_whole_number("cd_nom")
    return patch_df.select("cd_nom", number.alias("number"), name_id.alias("name_id"))


def patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all regional patches, with missing columns filled with null."""
    return read_patches(spark, data_dir)


def patch_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patch row to its taxon, or null if its name is not in the taxonomy."""
    return _read_resolved_patches(spark, data_dir).select("patch", "cd_nom", "cd_ref")


def patch_rows_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patch rows that feed the regional table, keyed by taxon id instead of name id."""
    return _read_resolved_patches(spark, data_dir).drop("cd_nom")


def bird_rows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's bird red list, tagged with its `source`: a patch or the register."""
    cell_specs = status_cells(
        "lrr_n", is_register_red_list_row(STANDARD_ROUTES, PatchScope.BIRDS)
    )
    register_df = aggregate_cells(
        _animal_red_lists(spark, data_dir), REGION_KEY, cell_specs
    )
    source = coalesce("patch", lit("register")).alias("source")
    combined_df = union_tables(
        [register_df, _read_routed_patches(spark, data_dir, PatchScope.BIRDS)]
    )
    return combined_df.select(*REGION_KEY, source, *PatchScope.BIRDS.value)


def register_bird_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bird codes for unpatched regions. The register covers only the breeding season."""
    breeding_spec = codes(
        "lrr_n", is_register_red_list_row(STANDARD_ROUTES, PatchScope.BIRDS)
    )
    birds_df = aggregate_cells(
        _animal_red_lists(spark, data_dir), REGION_KEY, [breeding_spec]
    )
    return birds_df.withColumns({"lrr_h": lit(""), "lrr_p": lit("")})


def yearly_red_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return red-list codes for non-bird animals, with the patch overriding rows in its scope."""
    register_spec = codes(
        "lrr", is_register_red_list_row(STANDARD_ROUTES, PatchScope.LAND_VERTEBRATES)
    )
    register_df = aggregate_cells(
        _animal_red_lists(spark, data_dir), REGION_KEY, [register_spec]
    )
    patch_df = _read_routed_patches(spark, data_dir, PatchScope.LAND_VERTEBRATES)
    return union_tables([register_df, patch_df]).select(*register_df.columns)


def _aggregate_per_taxon(
    spark: SparkSession, data_dir: str, *cell_specs: CellSpec
) -> DataFrame:
    return aggregate_cells(read_table(spark, data_dir, "bdc"), ["cd_ref"], cell_specs)


def _read_regional_statuses(
    spark: SparkSession, data_dir: str, *status_types: str
) -> DataFrame:
    return expand_to_regions(*read_tables(spark, data_dir, "bdc", "dep"), *status_types)


def _animal_red_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_regional_statuses(spark, data_dir, REGIONAL_RED_LIST).filter(
        col("regne") == ANIMALS
    )


def _read_resolved_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_names(
        read_patches(spark, data_dir), read_table(spark, data_dir, "taxref")
    )


def _read_routed_patches(
    spark: SparkSession, data_dir: str, scope: PatchScope
) -> DataFrame:
    dep = read_table(spark, data_dir, "dep")
    return route_patches(
        _read_resolved_patches(spark, data_dir), dep, STANDARD_ROUTES, scope
    )
