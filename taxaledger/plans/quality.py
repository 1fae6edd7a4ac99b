"""Data quality audits for rows that the published tables silently drop, duplicate or misassign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
)

from taxaledger.functions.aggregates import collect_ordered_list, collect_sorted_set
from taxaledger.functions.logic import all_matches, any_of, first_failure, holds
from taxaledger.functions.statuses import (
    STATUS_KEY,
    category,
    is_mainland,
    has_status_type,
    severity,
)
from taxaledger.functions.taxa import is_accepted
from taxaledger.functions.text import blank_to_null, is_present
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.territories import (
    SCOPE_KEY,
    join_territories,
    expand_to_regions,
    status_scopes,
    with_valid_spellings,
)
from taxaledger.plans.checklists import FAUNA, FLORA
from taxaledger.plans.national import national_statuses
from taxaledger.sinks.bucketed import per_taxon, summarise_register
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.vocabulary import (
    KINGDOM,
    LOCAL_STATUS_TYPES,
    NATIONAL_RED_LIST,
    PLANTS,
    REGIONAL_RED_LIST,
)


def taxonomy_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report broken references and missing names in the taxonomy, one row per name and problem."""
    taxref = read_table(spark, data_dir, "taxref")
    targets_df = taxref.select(
        col("cd_nom").alias("cd_ref"),
        holds(is_accepted()).alias("target_accepted"),
        blank_to_null("regne").alias("target_kingdom"),
    )
    parents_df = taxref.select(
        col("cd_nom").alias("cd_sup"), lit(True).alias("parent_known")
    )
    ref_id = col("cd_ref")
    parent_id = col("cd_sup")
    ref_problems = {
        "unknown_ref": ref_id.isNotNull() & col("target_accepted").isNull(),
        "ref_not_accepted": ~col("target_accepted"),
        "kingdom_differs": blank_to_null("regne") != col("target_kingdom"),
    }
    problems = {
        "no_ref": ref_id.isNull(),
        **ref_problems,
        "unknown_parent": parent_id.isNotNull() & col("parent_known").isNull(),
        "no_parent": is_accepted()
        & parent_id.isNull()
        & ~col("rang").eqNullSafe(KINGDOM),
        "no_name": ~is_present("lb_nom"),
    }
    problem = col("problem")
    related_id = when(problem.isin(*ref_problems), ref_id).when(
        problem == "unknown_parent", parent_id
    )
    return (
        skew_aware_join(
            skew_aware_join(taxref, targets_df, "cd_ref"),
            parents_df,
            "cd_sup",
            counted_in=taxref,
        )
        .withColumn("problem", explode(all_matches(problems)))
        .select("cd_nom", "problem", related_id.alias("related_id"))
    )


def orphan_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statuses that the national lists exclude because their ID is not an accepted taxon."""
    taxref = read_table(spark, data_dir, "taxref")
    names_df = taxref.selectExpr(
        "cd_nom AS cd_ref", "cd_ref AS points_to", "true AS known"
    )
    reason = first_failure(
        {
            "no_id": col("cd_ref").isNotNull(),
            "unknown": col("known"),
            "not_accepted": col("points_to") == col("cd_ref"),
        }
    )
    metrics = {
        "status_rows": count("*"),
        "status_types": count_distinct("lb_type_statut"),
        "first_ord": F.min("ord"),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        summarise_register(
            lambda bdc: bdc.groupBy("cd_ref").agg(*agg_exprs), spark, data_dir
        )
        .join(names_df, "cd_ref", "left")
        .select("cd_ref", reason.alias("reason"), "points_to", *metrics)
        .filter(col("reason").isNotNull())
    )


def status_classification_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the register's kingdom, class or group differs from the taxonomy.

    The filters rely on these denormalized columns.
    """
    taxref = read_table(spark, data_dir, "taxref")
    compared_columns = ["regne", "classe", "group2_inpn"]
    taxonomy_df = taxref.select(
        col("cd_nom").alias("cd_ref"), struct(*compared_columns).alias("taxonomy")
    )
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col(name).alias("register_value"),
            col("taxonomy")[name].alias("taxonomy_value"),
        )
        for name in compared_columns
    )
    return (
        summarise_register(
            lambda bdc: bdc.groupBy("cd_ref", *compared_columns).count(),
            spark,
            data_dir,
        )
        .join(taxonomy_df.hint("merge"), "cd_ref")
        .select("cd_ref", "count", inline(array(*comparisons)))
        .filter(~col("register_value").eqNullSafe(col("taxonomy_value")))
        .groupBy("cd_ref", "column_name", "register_value", "taxonomy_value")
        .agg(F.sum("count").alias("status_rows"))
    )


def unmatched_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report local statuses whose territory maps to no region, with a suggested spelling."""
    bdc, dep = read_tables(spark, data_dir, "bdc", "dep")
    local_statuses_df = bdc.filter(has_status_type(*LOCAL_STATUS_TYPES))
    unmatched_df = (
        join_territories(local_statuses_df, status_scopes(dep), SCOPE_KEY, "left_anti")
        .groupBy(*SCOPE_KEY)
        .agg(count("*").alias("status_rows"), count_distinct("cd_ref").alias("taxa"))
    )
    suggestion = array_min("spellings").alias("suggestion")
    return with_valid_spellings(unmatched_df, dep).select(
        *unmatched_df.columns, suggestion
    )


def conflicting_red_list_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report taxa with conflicting red-list codes in the same territory."""
    return summarise_register(find_conflicts, spark, data_dir)


def find_conflicts(bdc: DataFrame) -> DataFrame:
    """Return red-list statuses with multiple `codes`, along with the last and most severe code."""
    is_valid = (
        col("cd_ref").isNotNull() & is_present("lb_adm_tr") & is_present("code_statut")
    )
    return (
        bdc.filter(has_status_type(NATIONAL_RED_LIST, REGIONAL_RED_LIST) & is_valid)
        .groupBy(*STATUS_KEY, "code_statut")
        .agg(
            F.min("ord").alias("first"),
            F.max("ord").alias("last"),
            count("*").alias("rows"),
        )
        .groupBy(*STATUS_KEY)
        .agg(
            collect_ordered_list("code_statut", "first").alias("codes"),
            max_by("code_statut", "last").alias("last_code"),
            category(F.max(severity())).alias("worst_code"),
            F.sum("rows").alias("status_rows"),
        )
        .filter(size("codes") > 1)
        .withColumn("codes", array_join("codes", ", "))
    )


def checklist_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names and their statuses by kingdom and outcome: listed, or the excluding rule."""
    taxref = read_table(spark, data_dir, "taxref")
    counts_df = summarise_register(
        lambda bdc: bdc.groupBy("cd_ref").count(), spark, data_dir
    )
    fauna_outcome, flora_outcome = (
        first_failure(checklist.tests(), "listed") for checklist in (FAUNA, FLORA)
    )
    outcome = when(col("regne") == FAUNA.kingdom, fauna_outcome).otherwise(
        flora_outcome
    )
    return (
        taxref.select("cd_nom", "regne", outcome.alias("outcome"))
        .join(counts_df.withColumnRenamed("cd_ref", "cd_nom"), "cd_nom", "left")
        .groupBy("regne", "outcome")
        .agg(
            count("*").alias("names"),
            coalesce(F.sum("count"), lit(0)).alias("status_rows"),
        )
    )


def regional_taxa_missing_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plants that are in the regional table but not the national list, with the reason."""
    dep, taxref = read_tables(spark, data_dir, "dep", "taxref")
    reason = first_failure({"unknown": col("cd_nom").isNotNull(), **FLORA.tests()})

    def count_regions(bdc: DataFrame) -> DataFrame:
        return (
            expand_to_regions(
                bdc.filter(col("regne") == PLANTS).dropna(subset="cd_ref"), dep
            )
            .groupBy(col("cd_ref").alias("taxon"))
            .agg(count_distinct("region").alias("regions"))
        )

    return (
        per_taxon(count_regions, spark, data_dir, PLANTS, "bdc")
        .join(taxref.hint("merge"), col("taxon") == col("cd_nom"), "left")
        .select(
            col("taxon").alias("cd_ref"), "lb_nom", reason.alias("reason"), "regions"
        )
        .filter(col("reason").isNotNull())
    )


def flora_overseas_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed plants with national statuses from territories outside the mainland."""
    return per_taxon(find_overseas_statuses, spark, data_dir, PLANTS, "taxref", "bdc")


def find_overseas_statuses(taxref: DataFrame, bdc: DataFrame) -> DataFrame:
    """Return the codes for each listed plant and status type that has a non-mainland status."""
    in_mainland = holds(is_mainland())
    territory_filters = {"mainland_codes": in_mainland, "outside_codes": ~in_mainland}
    distinct_codes = {
        name: array_distinct(
            collect_ordered_list(
                "code_statut", "ord", condition & is_present("code_statut")
            )
        )
        for name, condition in territory_filters.items()
    }
    return (
        bdc.filter(FLORA.takes_status() & any_of(national_statuses(FLORA).values()))
        .groupBy(*STATUS_KEY, "code_statut")
        .agg(F.min("ord").alias("ord"))
        .groupBy("cd_ref", "lb_type_statut")
        .agg(
            *(
                blank_to_null(array_join(codes, ", ")).alias(name)
                for name, codes in distinct_codes.items()
            ),
            collect_sorted_set(blank_to_null("lb_adm_tr"), ~in_mainland).alias(
                "territories"
            ),
            bool_and(~in_mainland).alias("outside_only"),
            bool_or(~in_mainland).alias("outside"),
        )
        .filter("outside")
        .drop("outside")
        .join(FLORA.taxa(taxref).select("cd_ref"), "cd_ref")
    )
