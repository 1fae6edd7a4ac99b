"""Diffs, upserts and key migration between the previous and current releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from taxaledger.functions.aggregates import collect_ordered_list
from taxaledger.functions.logic import all_matches, first_match, holds
from taxaledger.functions.statuses import STATUS_KEY, category
from taxaledger.functions.text import blank_to_null
from taxaledger.operators.cells import collect_sorted_lists
from taxaledger.operators.changes import apply_changes, build_change_log, diff_rows
from taxaledger.operators.frames import union_tables, union_with_source
from taxaledger.operators.joins import null_safe_full_join, skew_aware_join, measured
from taxaledger.plans.checklists import FAUNA, FLORA
from taxaledger.plans.national import LIST_LAYER, build_fauna_list, build_flora_list
from taxaledger.plans.patches import (
    STANDARD_ROUTES,
    PatchRoute,
    read_patches,
    resolve_names,
)
from taxaledger.plans.regional import (
    FAUNA_STATUS_COLUMNS,
    REGION_KEY,
    build_flora_regions,
    fauna_register_cells,
    route_patches_by_scope,
)
from taxaledger.plans.standing import summarise_national_statuses
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_tables
from taxaledger.workspace import materialize


def taxonomy_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names added, removed, reassigned or edited between two taxonomy releases."""
    old_taxref, new_taxref = read_tables(spark, data_dir, "taxref_prev", "taxref")
    old, new = col("old"), col("new")
    was_accepted, is_accepted = (
        holds(row["cd_ref"] == col("cd_nom")) for row in (old, new)
    )
    in_both = old.isNotNull() & new.isNotNull()
    column_changed = {
        name: in_both & ~old[name].eqNullSafe(new[name])
        for name in sorted(new_taxref.columns)
    }
    change_type = first_match(
        {
            "added": old.isNull(),
            "removed": new.isNull(),
            "became_synonym": was_accepted & ~is_accepted,
            "became_accepted": is_accepted & ~was_accepted,
            "reassigned": column_changed["cd_ref"],
        },
        default="edited",
    )
    return diff_rows(old_taxref, new_taxref, ["cd_nom"]).select(
        "cd_nom",
        change_type.alias("change"),
        old["cd_ref"].alias("old_cd_ref"),
        new["cd_ref"].alias("new_cd_ref"),
        all_matches(column_changed).alias("changed_columns"),
    )


def status_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses added, withdrawn or changed between two register releases.

    Codes and remarks are compared one value at a time, so no task has to collect a full set of
    remarks in memory.
    """
    old_bdc, new_bdc = read_tables(spark, data_dir, "bdc_prev", "bdc")
    releases = {"old": old_bdc, "new": new_bdc}
    fields = [blank_to_null(name).alias(name) for name in ("code_statut", "rq_statut")]
    is_code = col("field") == "code_statut"
    value = col("value")
    value_counts = (
        union_with_source(releases, "release")
        .unpivot([*STATUS_KEY, "release"], fields, "field", "value")
        .filter(is_code | value.isNotNull())
        .groupBy(*STATUS_KEY, "field", "value")
        .agg(*(count_if(col("release") == name).alias(name) for name in releases))
    )

    row_counts = {name: F.sum(when(is_code, col(name))) for name in releases}
    value_by_release = struct(
        *(when(col(name) > 0, value).alias(name) for name in releases)
    )
    all_codes = collect_ordered_list(value_by_release, value, is_code)
    codes = {name: array_join(all_codes[name], ", ") for name in releases}
    in_one_release = value.isNotNull() & (least("old", "new") == 0)
    change_type = first_match(
        {
            "added": row_counts["old"] == 0,
            "withdrawn": row_counts["new"] == 0,
            "code_changed": bool_or(in_one_release & is_code),
            "remark_changed": bool_or(in_one_release),
        }
    )
    return (
        value_counts.groupBy(*STATUS_KEY)
        .agg(
            change_type.alias("change"),
            *(
                when(row_counts[name] > 0, codes[name]).alias(f"{name}_codes")
                for name in releases
            ),
            *(row_counts[name].alias(f"{name}_rows") for name in releases),
        )
        .filter(col("change").isNotNull())
    )


def red_list_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between national red-list categories, mapping taxa to their current IDs."""
    old_bdc, new_bdc, taxref = read_tables(spark, data_dir, "bdc_prev", "bdc", "taxref")
    releases = {
        "old": summarise_national_statuses(old_bdc),
        "new": summarise_national_statuses(new_bdc),
    }
    taxon_lookup = taxref.selectExpr("cd_nom AS cd_ref", "cd_ref AS taxon").dropna()
    old, new = col("old"), col("new")
    trend = first_match(
        {
            "new": old.isNull(),
            "dropped": new.isNull(),
            "worse": new > old,
            "better": new < old,
        },
        default="same",
    )
    max_severities = (
        F.max(when(col("release") == r, col("severity"))).alias(r) for r in releases
    )
    return (
        union_with_source(releases, "release")
        .filter(col("severity").isNotNull())
        .join(taxon_lookup, "cd_ref")
        .groupBy("taxon")
        .agg(*max_severities)
        .groupBy(*releases)
        .count()
        .select(
            *(
                coalesce(category(r), lit("none")).alias(f"{r}_category")
                for r in releases
            ),
            trend.alias("trend"),
            col("count").alias("taxa"),
        )
    )


def upsert_list(
    dataset: Dataset, old_df: DataFrame, new_df: DataFrame, sort_order: Sequence[Column]
) -> DataFrame:
    """Update the `Liste` table and CSV to match `new_df` and return the change log since `old_df`.

    A missing table is initialised from `old_df`. An existing table may contain any release, so the
    changes to merge are computed by diffing it against `new_df`. The change log depends only on
    the two releases, and reruns and restarts are idempotent.
    """
    is_first_run = not dataset.has(LIST_LAYER)
    if is_first_run:
        old_df = dataset.replace(LIST_LAYER, old_df)
    target_df = dataset.read(LIST_LAYER)
    new_df = materialize(new_df, "new-list")
    change_log = dataset.replace(
        f"{LIST_LAYER}_changes", build_change_log(old_df, new_df, ["cd_ref"])
    )
    pending = (
        change_log
        if is_first_run
        else materialize(build_change_log(target_df, new_df, ["cd_ref"]), "changes")
    )
    dataset.publish(
        LIST_LAYER, apply_changes(target_df, pending, ["cd_ref"]), sort_order
    )
    return change_log


def flora_list_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current release into the flora `Liste` and return the change log."""
    old_df = build_flora_list(*read_tables(spark, data_dir, "taxref_prev", "bdc_prev"))
    new_df = build_flora_list(*read_tables(spark, data_dir, "taxref", "bdc"))
    return upsert_list(Dataset(spark, output_dir), old_df, new_df, FLORA.order())


def fauna_list_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current release into the fauna `Liste` and return the change log."""
    old_df = build_fauna_list(
        *read_tables(spark, data_dir, "taxref_prev", "bdc_prev", "lrn_birds")
    )
    new_df = build_fauna_list(
        *read_tables(spark, data_dir, "taxref", "bdc", "lrn_birds")
    )
    return upsert_list(Dataset(spark, output_dir), old_df, new_df, FAUNA.order())


def flora_region_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flora `Region` cells changed in this release, for the regional release notes."""
    old_bdc, new_bdc, dep = read_tables(spark, data_dir, "bdc_prev", "bdc", "dep")
    old_df = build_flora_regions(old_bdc, dep)
    new_df = build_flora_regions(new_bdc, dep)
    cells = (
        struct(
            lit(name).alias("column_name"),
            col(f"{name}_old").alias("old_value"),
            col(f"{name}_new").alias("new_value"),
        )
        for name in new_df.drop(*REGION_KEY).columns
    )
    return (
        null_safe_full_join(old_df, new_df, REGION_KEY, ("_old", "_new"))
        .select(*REGION_KEY, inline(array(*cells)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def fauna_region_changes(
    spark: SparkSession, data_dir: str, routes: Sequence[PatchRoute] = STANDARD_ROUTES
) -> DataFrame:
    """Return the fauna `Region` cells changed in this release, for the regional release notes.

    Patches can produce several rows per taxon, so each cell is a sorted list of a column's distinct
    values. Values are read directly from the register and patches to avoid building every
    combination of their rows.
    """

    def read_cell_values(suffix: str) -> DataFrame:
        taxref, bdc, dep = read_tables(
            spark, data_dir, f"taxref{suffix}", f"bdc{suffix}", "dep"
        )
        patches = resolve_names(read_patches(spark, data_dir, routes, suffix), taxref)
        sources = [
            fauna_register_cells(bdc, dep, routes),
            *route_patches_by_scope(patches, dep, routes),
        ]
        unpivoted = union_tables(sources).unpivot(
            [*REGION_KEY], [*FAUNA_STATUS_COLUMNS], "column_name", "value"
        )
        return unpivoted.filter("value != ''")

    releases = {
        "old_values": read_cell_values("_prev"),
        "new_values": read_cell_values(""),
    }
    cells = union_tables(
        df.withColumnRenamed("value", name) for name, df in releases.items()
    )
    group_keys, (old, new) = [*REGION_KEY, "column_name"], map(col, releases)
    change_type = first_match(
        {"added": size(old) == 0, "removed": size(new) == 0}, "changed"
    )
    value_lists = collect_sorted_lists(
        cells, group_keys, {name: name for name in releases}
    )
    return value_lists.filter(old != new).select(
        *group_keys, change_type.alias("change"), old, new
    )


def rekey_previous_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the previous release's statuses to current taxon IDs, flagging split or unmatched taxa."""
    statuses, old_taxref, new_taxref = read_tables(
        spark, data_dir, "bdc_prev", "taxref_prev", "taxref"
    )
    current_ids = new_taxref.selectExpr("cd_nom", "cd_ref AS new_cd_ref")
    id_mapping = (
        old_taxref.selectExpr("cd_nom", "cd_ref AS old_cd_ref")
        .join(current_ids, "cd_nom")
        .groupBy("old_cd_ref")
        .agg(count_distinct("new_cd_ref").alias("successors"))
        .join(
            current_ids.withColumnRenamed("cd_nom", "old_cd_ref"), "old_cd_ref", "full"
        )
    )
    old_id = col("old_cd_ref")
    new_id = col("new_cd_ref")
    successor_count = coalesce("successors", lit(0))
    statuses = statuses.withColumnRenamed("cd_ref", "old_cd_ref")
    return skew_aware_join(statuses, measured(id_mapping), "old_cd_ref").select(
        "ord",
        old_id,
        new_id,
        "lb_type_statut",
        "lb_adm_tr",
        "code_statut",
        first_match({"lost": new_id.isNull(), "same": new_id == old_id}, "moved").alias(
            "outcome"
        ),
        successor_count.alias("successors"),
        (new_id.isNull() | (successor_count > 1)).alias("needs_review"),
    )
