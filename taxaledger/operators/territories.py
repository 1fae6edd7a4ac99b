"""The territory hierarchy: departments belong to former regions, which belong to current regions.

Local statuses are published per former region, simply called `region`. The register can reference
a territory at any level, so its rows are mapped to regions by a single join with `status_scopes`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    first,
    lit,
    rank,
)

from taxaledger.functions.logic import all_matches, first_match
from taxaledger.functions.statuses import has_status_type
from taxaledger.functions.text import blank_to_null, fold_name
from taxaledger.operators.joins import is_estimated_small, skew_aware_join
from taxaledger.vocabulary import (
    DEPARTMENTAL_PROTECTION,
    ZNIEFF_DETERMINANT,
    LOCAL_STATUS_TYPES,
    REGIONAL_PROTECTION,
    REGIONAL_RED_LIST,
)

SCOPE_KEY = ["lb_type_statut", "lb_adm_tr"]

# Territory tables up to this size are broadcast even when auto-broadcast is disabled, since a
# few hundred distinct names make a poor shuffle key.
TERRITORY_BROADCAST_BYTES = 4 << 20


def regions(dep: DataFrame) -> DataFrame:
    """Return one row per `region`, with the `current_region` from its first lookup row."""
    return _region_departments(dep).select("region", "current_region").distinct()


def region_names(dep: DataFrame) -> list[str]:
    """Return all region names in byte order."""
    return sorted(
        row.anc_reg for row in dep.select("anc_reg").dropna().distinct().collect()
    )


def territory_names(dep: DataFrame) -> DataFrame:
    """Return one row per region and territory name (`lb_adm_tr`) that maps to it.

    `level` is the first match among former, current and department, so a name used at several
    levels counts once. `department_rows` counts the region's lookup rows for a department of
    that name, and `name_rank` is the name's rank within the region in byte order.
    """
    return (
        _department_territory_names(dep)
        .groupBy("region", "current_region", "lb_adm_tr", "level")
        .agg(count_if(col("lb_adm_tr") == col("department")).alias("department_rows"))
        .withColumn(
            "name_rank", rank().over(Window.partitionBy("region").orderBy("lb_adm_tr"))
        )
    )


def status_scopes(dep: DataFrame) -> DataFrame:
    """Explode `territory_names` into one row per local status type valid for each name."""
    status_type = _explode_status_types(col("department_rows") > 0)
    return territory_names(dep).withColumn("lb_type_statut", status_type)


def department_scopes(dep: DataFrame) -> DataFrame:
    """Return the distinct status types and territory names that apply to each `department`."""
    status_type = _explode_status_types(col("lb_adm_tr") == col("department"))
    return (
        _department_territory_names(dep)
        .filter(col("department").isNotNull())
        .select("department", "lb_adm_tr", status_type.alias("lb_type_statut"))
        .distinct()
    )


def join_territories(
    rows: DataFrame, territories: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table of distinct names derived from the department lookup."""
    if is_estimated_small(territories, TERRITORY_BROADCAST_BYTES):
        return rows.join(broadcast(territories), keys, how)
    return skew_aware_join(rows, territories, keys, how)


def expand_to_regions(
    statuses: DataFrame, dep: DataFrame, *status_types: str
) -> DataFrame:
    """Expand statuses of `status_types` (default: all local types) to each applicable region."""
    type_filter = has_status_type(*(status_types or LOCAL_STATUS_TYPES))
    return join_territories(statuses.filter(type_filter), status_scopes(dep), SCOPE_KEY)


def with_valid_spellings(statuses: DataFrame, dep: DataFrame) -> DataFrame:
    """Add the valid territory names that match a row's, ignoring case, accents and punctuation.

    Matches go in the `spellings` array, which is null if there are none for the row's status type.
    """
    normalized = blank_to_null(fold_name("lb_adm_tr")).alias("folded")
    grouped_scopes = status_scopes(dep).groupBy("lb_type_statut", normalized)
    spellings = grouped_scopes.agg(collect_set("lb_adm_tr").alias("spellings"))
    join_keys = ["lb_type_statut", "folded"]
    return join_territories(
        statuses.select("*", normalized), spellings, join_keys, "left"
    ).drop("folded")


def _region_departments(dep: DataFrame) -> DataFrame:
    if is_estimated_small(dep, TERRITORY_BROADCAST_BYTES):
        # Coalesce the small lookup to one partition so windows and aggregations need no shuffle.
        dep = dep.coalesce(1)
    current_region = first("reg").over(Window.partitionBy("region").orderBy("ord"))
    return (
        dep.withColumnsRenamed({"anc_reg": "region", "dep": "department"})
        .dropna(subset="region")
        .select("region", current_region.alias("current_region"), "department")
    )


def _department_territory_names(dep: DataFrame) -> DataFrame:
    name = col("lb_adm_tr")
    names = array_distinct(array("region", "current_region", "department"))
    levels = {"former": name == col("region"), "current": name == col("current_region")}
    return (
        _region_departments(dep)
        .withColumn("lb_adm_tr", explode(names))
        .filter(name.isNotNull())
        .withColumn("level", first_match(levels, "department"))
    )


def _explode_status_types(is_department: Column) -> Column:
    """Explode into one row per status type that is valid at the row's territory level."""
    is_region = col("level") != "department"
    conditions = {
        REGIONAL_RED_LIST: is_region,
        REGIONAL_PROTECTION: is_region,
        DEPARTMENTAL_PROTECTION: is_department,
        ZNIEFF_DETERMINANT: lit(True),
    }
    return explode(all_matches(conditions))
