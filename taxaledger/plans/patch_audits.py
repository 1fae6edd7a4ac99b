"""Audit whether the patches can be reused for a new release, and which statuses they drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from taxaledger.functions.aggregates import concat_distinct_codes
from taxaledger.functions.logic import all_matches, any_of, first_match
from taxaledger.functions.statuses import is_mainland, has_status_type
from taxaledger.functions.text import blank_to_null, is_present
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import null_safe_full_join, skew_aware_join, measured
from taxaledger.operators.territories import (
    SCOPE_KEY,
    join_territories,
    expand_to_regions,
    status_scopes,
)
from taxaledger.plans.national import whole_taxon_assessments
from taxaledger.plans.patches import (
    STANDARD_ROUTES,
    PatchRoute,
    PatchScope,
    read_patches,
    is_register_red_list_row,
    resolve_names,
    route_patches,
    patch_for_region,
)
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.vocabulary import (
    ANIMALS,
    BREEDING,
    NATIONAL_RED_LIST,
    REGIONAL_RED_LIST,
    SEASONS,
)

NATIONAL_PATCH = "lrn_birds"
ALL_YEAR = "all"


def resolve_patch_names(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute] = STANDARD_ROUTES
) -> DataFrame:
    """Resolve each regional patch row to its taxon, reporting unresolved ids and duplicates."""
    taxref = read_table(spark, data_dir, "taxref")
    resolved = resolve_names(read_patches(spark, data_dir, routes), taxref)
    names = taxref.selectExpr("cd_nom AS cd_ref", "lb_nom AS accepted_name")
    taxon_counts = (
        resolved.filter(col("cd_ref").isNotNull())
        .groupBy("patch", "cd_ref")
        .agg(count("*").alias("rows_for_taxon"))
        .join(names.hint("merge"), "cd_ref", "left")
    )
    outcome = first_match(
        {
            "bad_id": col("cd_nom").isNull(),
            "unknown": col("cd_ref").isNull(),
            "accepted": col("cd_nom") == col("cd_ref"),
        },
        default="synonym",
    )
    return skew_aware_join(
        resolved, measured(taxon_counts), ["patch", "cd_ref"]
    ).select(
        "patch",
        "cd_nom",
        "cd_ref",
        "accepted_name",
        outcome.alias("outcome"),
        "rows_for_taxon",
    )


def regional_red_list_sources(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute] = STANDARD_ROUTES
) -> DataFrame:
    """Return the effective animal red-list assessments per region, with their season and origin."""
    taxref, bdc, dep = read_tables(spark, data_dir, "taxref", "bdc", "dep")
    season = first_match(
        {
            ALL_YEAR: is_register_red_list_row(routes, PatchScope.LAND_VERTEBRATES),
            BREEDING: is_register_red_list_row(routes, PatchScope.BIRDS),
        }
    )
    register_assessments = (
        expand_to_regions(bdc.filter(col("regne") == ANIMALS), dep, REGIONAL_RED_LIST)
        .withColumns(
            {"season": season, "code": col("code_statut"), "patch": lit("bdc")}
        )
        .filter(col("season").isNotNull())
    )
    patches = resolve_names(read_patches(spark, data_dir, routes), taxref)
    code_columns = {
        PatchScope.LAND_VERTEBRATES: [col("lrr").alias(ALL_YEAR)],
        PatchScope.BIRDS: [
            col(f"lrr_{season.lower()}").alias(season) for season in SEASONS
        ],
    }
    patch_assessments = [
        route_patches(patches, dep, routes, scope).unpivot(
            ["region", "cd_ref", "patch"], columns, "season", "code"
        )
        for scope, columns in code_columns.items()
    ]
    assessments = union_tables([register_assessments, *patch_assessments]).filter(
        is_present("code")
    )
    return assessments.select(
        "region", "cd_ref", "season", "code", col("patch").alias("origin")
    )


def patch_versus_register(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute] = STANDARD_ROUTES
) -> DataFrame:
    """Compare the vertebrate patch with the register's codes to check if it is still needed."""
    taxref, bdc, dep = read_tables(spark, data_dir, "taxref", "bdc", "dep")
    scope = PatchScope.LAND_VERTEBRATES
    join_keys = ["region", "cd_ref"]
    vertebrates = bdc.filter((col("regne") == ANIMALS) & scope.covers())
    register_codes = (
        expand_to_regions(vertebrates, dep, REGIONAL_RED_LIST)
        .filter(patch_for_region(routes, scope).isNotNull())
        .groupBy(*join_keys)
        .agg(concat_distinct_codes("code_statut").alias("lrr"))
    )
    patches = resolve_names(read_patches(spark, data_dir, routes), taxref)
    patch_codes = (
        route_patches(patches, dep, routes, scope)
        .groupBy(*join_keys)
        .agg(concat_distinct_codes("lrr").alias("lrr"))
    )
    verdict = first_match(
        {
            "patch_only": col("lrr_register").isNull(),
            "register_only": col("lrr_patch").isNull(),
            "same": col("lrr_register") == col("lrr_patch"),
        },
        default="differs",
    )
    return null_safe_full_join(
        register_codes, patch_codes, join_keys, ("_register", "_patch")
    ).withColumn("verdict", verdict)


def statuses_lost_to_patches(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute] = STANDARD_ROUTES
) -> DataFrame:
    """Find animals whose red-list status is overridden by a patch that has no row for them."""
    bdc, dep, taxref, lrn_birds = read_tables(
        spark, data_dir, "bdc", "dep", "taxref", "lrn_birds"
    )
    animals = bdc.filter(col("regne") == ANIMALS)
    national = animals.filter(
        has_status_type(NATIONAL_RED_LIST) & is_mainland() & PatchScope.BIRDS.covers()
    )

    applicable_patches = all_matches({route.patch: route.reaches() for route in routes})
    patched_territories = status_scopes(dep).select(
        *SCOPE_KEY, explode(applicable_patches).alias("patch")
    )
    regional = join_territories(
        animals.filter(has_status_type(REGIONAL_RED_LIST)),
        patched_territories.distinct(),
        SCOPE_KEY,
    ).filter(
        any_of((col("patch") == route.patch) & route.scope.covers() for route in routes)
    )

    national_patch = lit(NATIONAL_PATCH)
    overridden_statuses = union_tables(
        [national.withColumn("patch", national_patch), regional]
    )
    patch_entries = union_tables(
        [
            whole_taxon_assessments(lrn_birds).withColumn("patch", national_patch),
            resolve_names(read_patches(spark, data_dir, routes), taxref),
        ]
    ).select("patch", "cd_ref", lit(True).alias("listed"))
    return (
        union_tables([overridden_statuses, patch_entries])
        .filter(col("cd_ref").isNotNull())
        .groupBy("patch", "cd_ref")
        .agg(
            count("listed").alias("patch_rows"),
            count("*").alias("status_rows"),
            blank_to_null(concat_distinct_codes("code_statut")).alias("codes"),
        )
        .filter(col("patch_rows") == 0)
        .drop("patch_rows")
    )


def patch_name_drift(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute] = STANDARD_ROUTES
) -> DataFrame:
    """Find patch entries whose name id resolves differently in the old and new taxonomies."""
    lrn_birds, old_taxref, new_taxref = read_tables(
        spark, data_dir, "lrn_birds", "taxref_prev", "taxref"
    )
    national_entries = lrn_birds.select(
        lit(NATIONAL_PATCH).alias("patch"), col("cd_ref").alias("cd_nom")
    )
    old_cd_ref = col("old_cd_ref")
    new_cd_ref = col("new_cd_ref")
    drift = first_match(
        {"lost": new_cd_ref.isNull(), "found": old_cd_ref.isNull()}, default="moved"
    )
    return (
        union_tables([national_entries, read_patches(spark, data_dir, routes)])
        .groupBy("patch", col("cd_nom").alias("cited_id"))
        .agg(count("*").alias("patch_rows"))
        .join(
            old_taxref.selectExpr("cd_nom AS cited_id", "cd_ref AS old_cd_ref"),
            "cited_id",
            "left",
        )
        .join(
            new_taxref.selectExpr("cd_nom AS cited_id", "cd_ref AS new_cd_ref"),
            "cited_id",
            "left",
        )
        .filter(~old_cd_ref.eqNullSafe(new_cd_ref))
        .select(
            "patch",
            "cited_id",
            old_cd_ref,
            new_cd_ref,
            drift.alias("drift"),
            "patch_rows",
        )
    )
