"""Regional red-list patches: newer or more detailed lists that override part of the register.

Patches change between releases, so the mapping of patches to regions is configurable. A patch
overrides its entire scope: an in-scope animal that is missing from the patch loses its status.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from taxaledger.functions.logic import first_match, if_else, not_in
from taxaledger.functions.numbers import parse_whole_number
from taxaledger.functions.statuses import has_status_type
from taxaledger.operators.frames import empty_table, union_tables
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.territories import join_territories, regions
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.schemas import SEASONAL_COLUMNS, YEARLY_COLUMNS
from taxaledger.sources.tables import conform_to_schema, get_column_types, table_path
from taxaledger.vocabulary import (
    AMPHIBIANS,
    AURA,
    BIRDS,
    MAMMALS,
    PACA,
    REGIONAL_RED_LIST,
    REPTILES,
)

# Staging table that holds all patches of a delivery.
STAGED_PATCHES = "patches"


class PatchScope(Enum):
    """The animal group that a patch covers. Each value lists the columns the patch populates."""

    LAND_VERTEBRATES = YEARLY_COLUMNS
    BIRDS = SEASONAL_COLUMNS

    @property
    def schema(self) -> dict[str, str]:
        """The column names and types of a patch with this scope."""
        return {"cd_nom": "bigint", **dict.fromkeys(self.value, "string")}

    def covers(self) -> Column:
        """Return whether a register row refers to an animal in this scope."""
        if self is PatchScope.BIRDS:
            return col("classe") == BIRDS
        return col("classe").isin(MAMMALS, AMPHIBIANS) | (
            col("group2_inpn") == REPTILES
        )


@dataclass(frozen=True)
class PatchRoute:
    """A patch and the former regions it applies to, listed directly or by current region."""

    patch: str
    scope: PatchScope
    regions: tuple[str, ...] = ()
    current_regions: tuple[str, ...] = ()

    def reaches(self) -> Column:
        """Return whether the route matches the row's `region` or `current_region`."""
        matches_region = col("region").isin(list(self.regions))
        return matches_region | col("current_region").isin(list(self.current_regions))


# One route per patch. If routes with the same scope match a region, the first takes precedence.
STANDARD_ROUTES = (
    PatchRoute("lrr_aura", PatchScope.LAND_VERTEBRATES, current_regions=(AURA,)),
    PatchRoute("lrr_paca_birds", PatchScope.BIRDS, regions=(PACA,)),
    PatchRoute("lrr_aura_birds", PatchScope.BIRDS, current_regions=(AURA,)),
)


def patch_for_region(routes: Sequence[PatchRoute], scope: PatchScope) -> Column:
    """Return the patch for the row's region and `scope`, or null if the register applies."""
    return first_match(
        {route.patch: route.reaches() for route in routes if route.scope is scope}
    )


def outside_patched_classes() -> Column:
    """Return whether a register row's class is missing or not covered by any scope."""
    return not_in("classe", (BIRDS, MAMMALS, AMPHIBIANS))


def is_register_red_list_row(routes: Sequence[PatchRoute], scope: PatchScope) -> Column:
    """Return whether a region-expanded register row populates the red-list columns of `scope`."""
    is_red_list = has_status_type(REGIONAL_RED_LIST)
    is_unpatched = patch_for_region(routes, scope).isNull()
    if scope is PatchScope.BIRDS:
        return is_red_list & is_unpatched & scope.covers()
    is_out_of_scope = outside_patched_classes() & (col("group2_inpn") != REPTILES)
    return is_red_list & if_else(is_unpatched, col("classe") != BIRDS, is_out_of_scope)


def read_patches(
    spark: SparkSession,
    data_dir: str,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
    suffix: str = "",
) -> DataFrame:
    """Read the patch tables into one DataFrame with a `patch` column and a numeric `cd_nom`.

    `suffix` selects another release of the tables, such as '_prev'.
    """
    return read_cited_patches(spark, data_dir, routes, suffix).drop("cited_id")


def read_cited_patches(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute], suffix: str = ""
) -> DataFrame:
    """Read patches like `read_patches`, keeping the raw ID as the string column `cited_id`."""
    combined_schema = {
        **PatchScope.LAND_VERTEBRATES.schema,
        **PatchScope.BIRDS.schema,
        "patch": "string",
    }
    dataset = Dataset(spark, data_dir)
    if dataset.has(STAGED_PATCHES + suffix):
        df = _with_cited_id(
            dataset.read(STAGED_PATCHES + suffix), combined_schema, STAGED_PATCHES
        )
        return df.filter(col("patch").isin([route.patch for route in routes]))
    patch_dfs = [empty_table(spark, {**combined_schema, "cited_id": "string"})]
    for route in routes:
        df = spark.read.parquet(table_path(spark, data_dir, route.patch + suffix))
        df = _with_cited_id(df, route.scope.schema, route.patch)
        patch_dfs.append(df.withColumn("patch", lit(route.patch)))
    return union_tables(patch_dfs)


def resolve_names(patches: DataFrame, taxref: DataFrame) -> DataFrame:
    """Look up the `cd_ref` of each cited name, leaving it null for names not in the taxonomy."""
    return skew_aware_join(patches, taxref.select("cd_nom", "cd_ref"), "cd_nom")


def route_patches(
    patches: DataFrame, dep: DataFrame, routes: Sequence[PatchRoute], scope: PatchScope
) -> DataFrame:
    """Expand the rows of each patch in `scope` to every `region` that the patch applies to."""
    region_patch_df = regions(dep).select(
        "region", patch_for_region(routes, scope).alias("patch")
    )
    return join_territories(patches, region_patch_df, "patch")


def _with_cited_id(df: DataFrame, schema: Mapping[str, str], source: str) -> DataFrame:
    id_type = get_column_types(df).get("cd_nom")
    if "cited_id" not in df.columns:
        df = df.withColumn(
            "cited_id", expr("cd_nom" if id_type else "NULL").cast("string")
        )
    if id_type == "string":
        df = df.withColumn("cd_nom", parse_whole_number("cd_nom"))
    return conform_to_schema(df, {**schema, "cited_id": "string"}, source)
