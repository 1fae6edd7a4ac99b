"""Reports on local statuses at each level of the territory hierarchy."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from taxaledger.functions.aggregates import collect_ordered_list, collect_sorted_set
from taxaledger.functions.logic import holds
from taxaledger.functions.statuses import (
    STATUS_KEY,
    category,
    is_threatened,
    has_status_type,
    severity,
)
from taxaledger.functions.text import fold_name, labelled
from taxaledger.operators.cells import aggregate_cells
from taxaledger.operators.numbering import add_row_numbers
from taxaledger.operators.territories import (
    SCOPE_KEY,
    department_scopes,
    join_territories,
    regions,
    expand_to_regions,
    territory_names,
)
from taxaledger.plans.checklists import FLORA
from taxaledger.plans.regional import department_cells, region_order
from taxaledger.plans.standing import (
    summarise_national_statuses,
    summarise_regional_statuses,
)
from taxaledger.session import partitions_for
from taxaledger.sinks.bucketed import per_taxon, summarise_register
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.vocabulary import (
    DEPARTMENTAL_PROTECTION,
    ZNIEFF_DETERMINANT,
    LOCAL_STATUS_TYPES,
    PLANTS,
    REGIONAL_PROTECTION,
    REGIONAL_RED_LIST,
    REGIONAL_STATUS_TYPES,
)

DEPARTMENT_TABLE = "department_statuses"

# Target number of statuses per lookup task, counting each once per department it applies to.
STATUSES_PER_TASK = 750_000


def region_members(dep: DataFrame) -> DataFrame:
    """Return one row per `region` with its `departments` in lookup order, keeping duplicates."""
    return (
        dep.filter(col("anc_reg").isNotNull())
        .groupBy(col("anc_reg").alias("region"))
        .agg(
            collect_ordered_list("dep", "ord", col("dep").isNotNull()).alias(
                "departments"
            )
        )
    )


def with_region_names(statuses: DataFrame, dep: DataFrame) -> DataFrame:
    """Left join statuses to the department lookup; unmatched departments get null regions."""
    department_lookup = dep.select(col("dep").alias("lb_adm_tr"), "anc_reg", "reg")
    return join_territories(statuses, department_lookup, "lb_adm_tr", "left")


def former_region_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each former region with its current region, departments and status counts per level."""
    dep, bdc = read_tables(spark, data_dir, "dep", "bdc")
    levels = {
        "own_rows": "former",
        "current_rows": "current",
        "department_rows": "department",
    }
    level_counts = (
        coalesce(F.sum(when(col("level") == level, col("count"))), lit(0)).alias(name)
        for name, level in levels.items()
    )
    return (
        territory_names(dep)
        .join(bdc.groupBy("lb_adm_tr").count(), "lb_adm_tr", "left")
        .groupBy("region", "current_region")
        .agg(*level_counts)
        .join(region_members(dep), "region")
        .select("region", "current_region", "departments", *levels)
    )


def statuses_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand regional statuses to their regions, to trace published cells to their source rows."""
    expanded = expand_to_regions(
        *read_tables(spark, data_dir, "bdc", "dep"), *REGIONAL_STATUS_TYPES
    )
    source_columns = ["ord", "cd_ref", "lb_type_statut", "lb_adm_tr", "code_statut"]
    return expanded.select(
        "region", *source_columns, col("level").alias("matched_level")
    )


def region_taxon_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each region's protected or red-listed taxa in publication order."""
    dep = read_table(spark, data_dir, "dep")

    def count_statuses(bdc: DataFrame) -> DataFrame:
        expanded = expand_to_regions(bdc, dep, REGIONAL_PROTECTION, REGIONAL_RED_LIST)
        return expanded.groupBy("region", "cd_ref").agg(count("*").alias("status_rows"))

    return add_row_numbers(
        summarise_register(count_statuses, spark, data_dir), region_order(), "position"
    )


def departmental_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise plant protection per department and taxon, including unmatched departments."""
    dep = read_table(spark, data_dir, "dep")
    group_keys = ["lb_adm_tr", "anc_reg", "reg", "cd_ref"]

    def build_cells(bdc: DataFrame) -> DataFrame:
        protections = bdc.filter(
            (col("regne") == PLANTS) & has_status_type(DEPARTMENTAL_PROTECTION)
        )
        return aggregate_cells(
            with_region_names(protections, dep),
            group_keys,
            department_cells(),
            "status_rows",
        )

    cells = per_taxon(build_cells, spark, data_dir, PLANTS, "bdc")
    label = labelled("lb_adm_tr", "codes").alias("label")
    return cells.select(*group_keys, label, "remarks", "status_rows")


def department_standing(bdc: DataFrame, dep: DataFrame) -> DataFrame:
    """Return protection flags, red-list category and ZNIEFF status per department and taxon."""
    total_rows, _ = _count_department_rows(bdc, dep)
    num_partitions = partitions_for(bdc.sparkSession, total_rows, STATUSES_PER_TASK)
    # The join preserves the partition count only if both sides use the same count.
    national = (
        summarise_national_statuses(bdc)
        .select("cd_ref", "protected")
        .repartition(num_partitions, "cd_ref")
    )
    statuses = (
        bdc.filter(has_status_type(*LOCAL_STATUS_TYPES) & col("cd_ref").isNotNull())
        .groupBy(*STATUS_KEY)
        .agg(
            F.max(when(has_status_type(REGIONAL_RED_LIST), severity())).alias(
                "severity"
            )
        )
        # Repartition by taxon before the fan-out to avoid shuffling each status once per department.
        .repartition(num_partitions, "cd_ref")
        .join(national, "cd_ref", "left")
    )
    return (
        join_territories(statuses, department_scopes(dep), SCOPE_KEY)
        .groupBy("department", "cd_ref")
        .agg(
            bool_or(holds("protected")).alias("pn"),
            bool_or(has_status_type(REGIONAL_PROTECTION)).alias("pr"),
            bool_or(has_status_type(DEPARTMENTAL_PROTECTION)).alias("pd"),
            bool_or(has_status_type(ZNIEFF_DETERMINANT)).alias("znieff"),
            category(F.max("severity")).alias("lrr"),
        )
    )


def department_status_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a lookup table of statuses per department and taxon, partitioned by department."""
    bdc, dep = read_tables(spark, data_dir, "bdc", "dep")
    statuses = summarise_register(
        partial(department_standing, dep=dep), spark, data_dir
    )
    # Each task sorts all the rows it writes, so salt departments into files, a few per task.
    total_rows, max_rows = _count_department_rows(bdc, dep)
    salt = pmod(xxhash64("cd_ref"), math.ceil(max_rows / STATUSES_PER_TASK) or 1)
    departments = department_scopes(dep).select("department").distinct()
    partition_dirs = departments.withColumn(
        "folder", _partition_dir_name(col("department"))
    )
    num_partitions = partitions_for(spark, total_rows, STATUSES_PER_TASK)
    partitioned = join_territories(statuses, partition_dirs, "department").repartition(
        num_partitions, "folder", salt
    )
    return (
        Dataset(spark, output_dir)
        .replace(DEPARTMENT_TABLE, partitioned, ["folder"])
        .drop("folder")
    )


def read_department(dataset: Dataset, department: str) -> DataFrame:
    """Read one department's rows from the published lookup, using partition pruning."""
    name = lit(department)
    predicate = (col("folder") == _partition_dir_name(name)) & (
        col("department") == name
    )
    return dataset.read(DEPARTMENT_TABLE).filter(predicate).drop("folder")


def current_region_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statuses by current region, showing where its former regions differ."""
    dep = read_table(spark, data_dir, "dep")
    former_region_counts = (
        regions(dep).groupBy("current_region").agg(count("*").alias("former_regions"))
    )
    aggregations = {
        "protected_in": count_if("protected"),
        "znieff_in": count_if("indicator"),
        "assessed_in": count("severity"),
        "best_category": category(F.min("severity")),
        "worst_category": category(F.max("severity")),
    }

    def aggregate_by_current_region(bdc: DataFrame) -> DataFrame:
        return (
            summarise_regional_statuses(bdc, dep, *REGIONAL_STATUS_TYPES)
            .groupBy("current_region", "cd_ref")
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )

    summary = summarise_register(aggregate_by_current_region, spark, data_dir)
    return join_territories(summary, former_region_counts, "current_region").select(
        "current_region", "cd_ref", "former_regions", *aggregations
    )


def flora_status_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed plant's national statuses and the regions where it has local statuses."""
    build_sheets = partial(build_flora_sheets, dep=read_table(spark, data_dir, "dep"))
    return per_taxon(build_sheets, spark, data_dir, PLANTS, "taxref", "bdc")


def build_flora_sheets(taxref: DataFrame, bdc: DataFrame, dep: DataFrame) -> DataFrame:
    """Join listed plants to their national status summary and a region list per local status."""
    plant_statuses = bdc.filter(col("regne") == PLANTS)
    conditions = {
        "protected_in": col("protected"),
        "threatened_in": is_threatened(category("severity")),
        "znieff_in": col("indicator"),
    }
    regional = (
        summarise_regional_statuses(plant_statuses, dep, *REGIONAL_STATUS_TYPES)
        .groupBy("cd_ref")
        .agg(
            *(
                collect_sorted_set("region", condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        FLORA.taxa(taxref)
        .join(summarise_national_statuses(plant_statuses), "cd_ref", "left")
        .join(regional, "cd_ref", "left")
        .select(
            "cd_ref",
            "lb_nom",
            holds("protected").alias("pn"),
            category("severity").alias("lrn"),
            *(coalesce(name, array()).alias(name) for name in conditions),
        )
    )


def _count_department_rows(bdc: DataFrame, dep: DataFrame) -> tuple[int, int]:
    """Count the local status rows that apply to each department and return the sum and maximum."""
    scope_counts = (
        bdc.filter(has_status_type(*LOCAL_STATUS_TYPES)).groupBy(*SCOPE_KEY).count()
    )
    expanded = join_territories(scope_counts, department_scopes(dep), SCOPE_KEY)
    department_counts = expanded.groupBy("department").agg(F.sum("count").alias("rows"))
    total_rows, max_rows = department_counts.agg(F.sum("rows"), F.max("rows")).first()
    return total_rows or 0, max_rows or 0


def _partition_dir_name(department: Column) -> Column:
    """Return a portable directory name. Rows keep the original name, which may not be path-safe."""
    return concat(lit("dep-"), fold_name(department))
