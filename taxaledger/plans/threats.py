"""Reports on threatened taxa, based on the register without applying regional patches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
)

from taxaledger.functions.statuses import category, is_threatened, severity
from taxaledger.functions.taxa import is_accepted
from taxaledger.functions.text import french_sort_keys, is_present
from taxaledger.operators.frames import blanks_to_null, top_n_per_group
from taxaledger.operators.joins import shuffle_join
from taxaledger.plans.national import whole_taxon_assessments
from taxaledger.plans.standing import (
    summarise_national_statuses,
    regional_categories,
    summarise_regional_statuses,
)
from taxaledger.sinks.bucketed import ANY_KINGDOM, per_taxon, summarise_register
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.vocabulary import (
    BIRDS,
    BREEDING,
    DEPARTMENTAL_PROTECTION,
    MAINLAND_PRESENCE_CODES,
    REGIONAL_PROTECTION,
    REGIONAL_RED_LIST,
    SPECIES,
)


def regional_threat_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish, per region and species group, how many of the assessed taxa are threatened."""
    summary = (
        _assessed_taxa(spark, data_dir, lit(True))
        .groupBy("region", "regne", "group2_inpn")
        .agg(
            count("*").alias("assessed"),
            count_if(col("category") == "NT").alias("near_threatened"),
            count_if(is_threatened("category")).alias("threatened"),
        )
        .withColumn("threatened_share", col("threatened") / col("assessed"))
    )
    sort_order = [*french_sort_keys("region"), "regne", "group2_inpn"]
    return Dataset(spark, output_dir).publish("threat_summary", summary, sort_order)


def threatened_unprotected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxa threatened in a region with no national, regional or departmental protection."""
    dep, taxref = read_tables(spark, data_dir, "dep", "taxref")
    local_types = (REGIONAL_RED_LIST, REGIONAL_PROTECTION, DEPARTMENTAL_PROTECTION)

    def find_unprotected_taxa(bdc: DataFrame) -> DataFrame:
        return (
            summarise_regional_statuses(bdc, dep, *local_types)
            .withColumn("category", category("severity"))
            .filter(is_threatened("category") & ~col("protected"))
            .join(
                summarise_national_statuses(bdc).filter("protected"),
                "cd_ref",
                "left_anti",
            )
        )

    taxon_names = taxref.select(col("cd_nom").alias("cd_ref"), "lb_nom")
    unprotected = shuffle_join(
        summarise_register(find_unprotected_taxa, spark, data_dir),
        taxon_names,
        "cd_ref",
    )
    return unprotected.select("region", "cd_ref", "lb_nom", "category")


def regional_versus_national_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each taxon's regional category with its national one (breeding season for birds)."""
    dep, lrn_birds, taxref = read_tables(spark, data_dir, "dep", "lrn_birds", "taxref")
    bird_ids = taxref.filter(col("classe") == BIRDS).select(
        col("cd_nom").alias("cd_ref")
    )
    breeding_severities = (
        whole_taxon_assessments(lrn_birds)
        .filter(col("season") == BREEDING)
        .groupBy("cd_ref")
        .agg(F.max(severity("statut")).alias("national"))
        .join(bird_ids, "cd_ref", "left_semi")
    )

    def join_assessments(bdc: DataFrame) -> DataFrame:
        non_bird_severities = (
            summarise_national_statuses(bdc)
            .select("cd_ref", col("severity").alias("national"))
            .join(bird_ids, "cd_ref", "left_anti")
        )
        national = breeding_severities.unionByName(non_bird_severities).filter(
            col("national").isNotNull()
        )
        return regional_categories(bdc, dep).join(national, "cd_ref")

    return summarise_register(join_assessments, spark, data_dir).select(
        "region",
        "cd_ref",
        col("category").alias("regional_category"),
        category("national").alias("national_category"),
        (col("severity") - col("national")).alias("gap"),
    )


def top_threatened_families(
    spark: SparkSession, data_dir: str, families: int = 10
) -> DataFrame:
    """Rank the families with the most threatened taxa in each region."""
    counts = (
        _assessed_taxa(spark, data_dir, is_threatened())
        .filter(is_present("famille"))
        .groupBy("region", "famille")
        .agg(
            count("*").alias("threatened"),
            count_if(col("category") == "CR").alias("critical"),
        )
    )
    sort_order = [desc("threatened"), desc("critical"), "famille"]
    ranked = top_n_per_group(counts, ["region"], sort_order, families)
    return ranked.select("region", "position", "famille", "threatened", "critical")


def status_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assessed, threatened and protected mainland species, with subtotals down to family."""
    levels = ["regne", "classe", "ordre", "famille"]
    flags = ["assessed", "threatened", "protected"]
    is_mainland_species = (col("rang") == SPECIES) & col("fr").isin(
        *MAINLAND_PRESENCE_CODES
    )

    def join_national_statuses(taxref: DataFrame, bdc: DataFrame) -> DataFrame:
        species = blanks_to_null(taxref.filter(is_accepted() & is_mainland_species))
        return species.join(summarise_national_statuses(bdc), "cd_ref", "left")

    return (
        per_taxon(join_national_statuses, spark, data_dir, ANY_KINGDOM, "taxref", "bdc")
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("species"),
            *(count_if(flag).alias(flag) for flag in flags),
        )
        .select("depth", *levels, "species", *flags)
    )


def _assessed_taxa(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    """Return the `regional_categories` of statuses matching `condition`, joined to accepted taxa."""
    dep = read_table(spark, data_dir, "dep")

    def build_assessments(bdc: DataFrame, taxref: DataFrame) -> DataFrame:
        assessments = regional_categories(bdc.filter(condition), dep)
        return assessments.join(taxref.filter(is_accepted()), "cd_ref")

    return per_taxon(build_assessments, spark, data_dir, ANY_KINGDOM, "bdc", "taxref")
