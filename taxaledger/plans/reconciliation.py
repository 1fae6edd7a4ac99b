"""Row-level register reconciliation: where each row is published, or which rule excludes it.

Outcomes are derived from the same filter conditions that the publishing jobs use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, size, struct

from taxaledger.functions.aggregates import collect_sorted_set
from taxaledger.functions.logic import any_of, first_failure, first_match, if_else
from taxaledger.functions.statuses import has_status_type
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.territories import SCOPE_KEY, expand_to_regions
from taxaledger.plans.checklists import FAUNA, FLORA
from taxaledger.plans.national import LIST_LAYER, national_statuses, national_types
from taxaledger.plans.patches import (
    STANDARD_ROUTES,
    PatchRoute,
    PatchScope,
    is_register_red_list_row,
)
from taxaledger.plans.regional import REGION_LAYER
from taxaledger.sources.tables import read_tables
from taxaledger.vocabulary import (
    ANIMALS,
    LOCAL_STATUS_TYPES,
    PLANTS,
    REGIONAL_RED_LIST,
    REGIONAL_STATUS_TYPES,
)
from taxaledger.workspace import materialize

_LISTS = (FAUNA, FLORA)
# Rows with the same values in these columns map to the same regions.
_KIND = ("regne", "classe", "group2_inpn", *SCOPE_KEY)


def reconcile_register(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute] = STANDARD_ROUTES
) -> DataFrame:
    """Return the target `layer`, outcome (`fate`) and target `regions` of every register row.

    `fate` is the first rule that excludes the row (other_kingdom, unused_type, territory, class,
    not_listed), or 'published' if none does.
    """
    bdc, taxref, dep = read_tables(spark, data_dir, "bdc", "taxref", "dep")
    register_df = bdc.withColumn("kind", struct(*_KIND))
    listed_df = union_tables(
        c.taxa(taxref).selectExpr("regne", "cd_ref", "true AS listed") for c in _LISTS
    )
    enriched_df = skew_aware_join(register_df, listed_df, ["cd_ref", "regne"])
    enriched_df = skew_aware_join(
        enriched_df,
        _regions_by_row_kind(bdc, dep, routes),
        "kind",
        counted_in=register_df,
    )

    kingdom = col("regne")
    regions = col("regions")
    is_national = any_of(
        (kingdom == c.kingdom) & has_status_type(*national_types(c).values())
        for c in _LISTS
    )
    is_regional = any_of(
        (kingdom == name) & has_status_type(*status_types)
        for name, status_types in (
            (ANIMALS, REGIONAL_STATUS_TYPES),
            (PLANTS, LOCAL_STATUS_TYPES),
        )
    )
    layer = first_match({LIST_LAYER: is_national, REGION_LAYER: is_regional})
    in_territory = any_of(c.takes_status() for c in _LISTS)
    in_class = any_of(
        c.takes_status() & any_of(national_statuses(c).values()) for c in _LISTS
    )
    checks = {
        "other_kingdom": kingdom.isin(ANIMALS, PLANTS),
        "unused_type": layer.isNotNull(),
        "territory": if_else(is_national, in_territory, regions.isNotNull()),
        "class": if_else(is_national, in_class, size(regions) > 0),
        "not_listed": is_regional | col("listed"),
    }
    return enriched_df.select(
        "ord",
        "cd_ref",
        "regne",
        layer.alias("layer"),
        first_failure(checks, default="published").alias("fate"),
        coalesce(regions, array()).alias("regions"),
    )


def _regions_by_row_kind(
    bdc: DataFrame, dep: DataFrame, routes: Sequence[PatchRoute]
) -> DataFrame:
    """Map each row `kind` with a matching territory to the `regions` that publish it."""
    is_animal_red_list = (col("regne") == ANIMALS) & has_status_type(REGIONAL_RED_LIST)
    is_published = ~is_animal_red_list | any_of(
        is_register_red_list_row(routes, scope) for scope in PatchScope
    )
    is_eligible = (col("regne") == PLANTS) | (
        col("regne") == ANIMALS
    ) & has_status_type(*REGIONAL_STATUS_TYPES)
    kinds_df = expand_to_regions(bdc.filter(is_eligible).select(*_KIND).distinct(), dep)
    grouped_by_kind = kinds_df.groupBy(struct(*_KIND).alias("kind"))
    return materialize(
        grouped_by_kind.agg(
            collect_sorted_set("region", is_published).alias("regions")
        ),
        "kinds",
    )
