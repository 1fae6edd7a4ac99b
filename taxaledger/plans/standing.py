"""Aggregate register rows into status flags per taxon, at national or regional level.

Reports join these summaries instead of the raw register to avoid skew: a taxon with many rows is
reduced to one before any join, mostly by partial aggregation ahead of the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from taxaledger.functions.statuses import (
    category,
    is_mainland,
    is_threatened,
    has_status_type,
    severity,
)
from taxaledger.operators.territories import expand_to_regions
from taxaledger.vocabulary import (
    DEPARTMENTAL_PROTECTION,
    ZNIEFF_DETERMINANT,
    NATIONAL_PROTECTION,
    NATIONAL_RED_LIST,
    REGIONAL_PROTECTION,
    REGIONAL_RED_LIST,
)


def summarise_national_statuses(bdc: DataFrame) -> DataFrame:
    """Return one row per taxon that is nationally protected or red-listed on the mainland.

    `protected` flags protection and `assessed` flags a red-list entry. `severity` is the taxon's
    maximum threat level, and `threatened` is derived from it. Both are null if none of the taxon's
    codes is on the threat scale.
    """
    is_red_list = has_status_type(NATIONAL_RED_LIST)
    is_national = (
        has_status_type(NATIONAL_PROTECTION, NATIONAL_RED_LIST) & is_mainland()
    )
    return (
        bdc.filter(is_national & col("cd_ref").isNotNull())
        .groupBy("cd_ref")
        .agg(
            bool_or(~is_red_list).alias("protected"),
            bool_or(is_red_list).alias("assessed"),
            F.max(when(is_red_list, severity())).alias("severity"),
        )
        .withColumn("threatened", is_threatened(category("severity")))
    )


def summarise_regional_statuses(
    bdc: DataFrame, dep: DataFrame, *status_types: str
) -> DataFrame:
    """Aggregate statuses of the given `status_types` to one row per region and taxon.

    `protected` flags regional or departmental protection, `indicator` flags ZNIEFF determinant
    taxa, and `severity` is the taxon's maximum threat level in the regional red list.
    """
    return (
        expand_to_regions(bdc.filter(col("cd_ref").isNotNull()), dep, *status_types)
        .groupBy("region", "current_region", "cd_ref")
        .agg(
            bool_or(
                has_status_type(REGIONAL_PROTECTION, DEPARTMENTAL_PROTECTION)
            ).alias("protected"),
            bool_or(has_status_type(ZNIEFF_DETERMINANT)).alias("indicator"),
            F.max(when(has_status_type(REGIONAL_RED_LIST), severity())).alias(
                "severity"
            ),
        )
    )


def regional_categories(bdc: DataFrame, dep: DataFrame) -> DataFrame:
    """Return the red-list `category` and `severity` for each region and taxon that has one."""
    assessments = summarise_regional_statuses(
        bdc.filter(severity().isNotNull()), dep, REGIONAL_RED_LIST
    )
    return assessments.select(
        "region", "cd_ref", "severity", category("severity").alias("category")
    )
