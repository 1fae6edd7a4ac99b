"""Build name search indexes and match names cited in external lists to the taxonomy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    posexplode,
    size,
    split,
    struct,
    when,
)

from taxaledger.functions.logic import holds
from taxaledger.functions.taxa import is_accepted
from taxaledger.functions.text import blank_to_null, normalise_name
from taxaledger.operators.cells import collect_sorted_lists
from taxaledger.operators.joins import skew_aware_join, measured
from taxaledger.operators.spelling import find_fuzzy_matches
from taxaledger.plans.checklists import FLORA
from taxaledger.plans.standing import summarise_national_statuses
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.vocabulary import YES
from taxaledger.workspace import materialize

EXTRA_LISTS = ("wetland", "invasive")
UNMATCHED = "none"


def synonym_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the direct synonyms of each accepted taxon so that former names are searchable."""
    taxref = read_table(spark, data_dir, "taxref")
    synonyms = taxref.filter(~is_accepted()).withColumn("name", blank_to_null("lb_nom"))
    synonym_lists = collect_sorted_lists(
        synonyms, ["cd_ref"], {"ids": "cd_nom", "names": "name"}
    )
    synonym_ids = coalesce("ids", array().cast("array<bigint>"))
    synonym_names = array_except("names", array("lb_nom"))
    return (
        taxref.filter(is_accepted())
        .join(synonym_lists.hint("merge"), "cd_ref", "left")
        .select(
            "cd_ref",
            "lb_nom",
            size(synonym_ids).cast("bigint").alias("synonym_count"),
            synonym_ids.alias("synonym_ids"),
            blank_to_null(array_join(synonym_names, " ; ")).alias("synonym_names"),
        )
    )


def common_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accepted taxon and common name, with a count of taxa sharing the name."""
    taxa = read_table(spark, data_dir, "taxref").filter(is_accepted())
    names = array_distinct(array_remove(split(normalise_name("nom_vern"), " ?, ?"), ""))
    index = taxa.select("cd_ref", posexplode(names).alias("place", "common_name"))
    name_counts = index.groupBy("common_name").agg(count("*").alias("taxa_sharing"))
    name_counts = materialize(name_counts, "shared-names")
    return skew_aware_join(
        index, name_counts, "common_name", frequency="taxa_sharing"
    ).select(
        "common_name", "cd_ref", (col("place") + 1).alias("name_order"), "taxa_sharing"
    )


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scientific names that map to multiple taxa and flag differences in protection."""
    taxref, bdc = read_tables(spark, data_dir, "taxref", "bdc")
    scientific_name = blank_to_null(normalise_name("lb_nom")).alias("scientific_name")
    name_taxon_pairs = (
        skew_aware_join(taxref, summarise_national_statuses(bdc), "cd_ref")
        .groupBy(
            scientific_name,
            "cd_ref",
            holds("protected").cast("int").alias("protected_taxa"),
        )
        .agg(count("*").alias("name_rows"))
        .dropna()
    )
    taxa_by_name = collect_sorted_lists(
        name_taxon_pairs,
        ["scientific_name"],
        {"cd_refs": "cd_ref"},
        sums=["name_rows", "protected_taxa"],
    )
    protection_differs = col("protected_taxa").between(1, size("cd_refs") - 1)
    return taxa_by_name.filter(size("cd_refs") > 1).select(
        "scientific_name",
        "name_rows",
        "cd_refs",
        "protected_taxa",
        protection_differs.alias("protection_differs"),
    )


def match_entries(entries: DataFrame, taxref: DataFrame) -> DataFrame:
    """Match list entries to taxa, adding `matched_by`, the number of `candidates` and `cd_ref`.

    The first method that finds a match is used, in this order: id, name with author, name alone.
    If that method matches multiple taxa, the entry is ambiguous and its `cd_ref` is null.
    """
    normalised = entries.withColumn("cited", blank_to_null(normalise_name("nom_cite")))
    id_match_fields = [
        lit(1).cast("bigint").alias("taxa"),
        col("cd_ref").alias("taxon"),
    ]
    id_lookup = taxref.select(
        "cd_nom", struct(lit("id").alias("way"), *id_match_fields).alias("by_id")
    )

    match_keys = {
        "full_name": normalise_name("nom_complet"),
        "name": normalise_name("lb_nom"),
    }
    name_variants = taxref.withColumns(match_keys).unpivot(
        "cd_ref", list(match_keys), "way", "cited"
    )
    precedence = array_position(lit(list(match_keys)), col("way"))
    name_lookup = (
        skew_aware_join(
            name_variants, normalised.select("cited").distinct(), "cited", "left_semi"
        )
        .groupBy("cited", "way")
        .agg(count_distinct("cd_ref").alias("taxa"), F.min("cd_ref").alias("taxon"))
        .groupBy("cited")
        .agg(min_by(struct("way", "taxa", "taxon"), precedence).alias("by_name"))
    )
    joined = skew_aware_join(
        skew_aware_join(normalised, id_lookup, "cd_nom"),
        name_lookup,
        "cited",
        counted_in=normalised,
    )
    match = coalesce("by_id", "by_name")
    return joined.select(
        *entries.columns,
        "cited",
        coalesce(match["way"], lit(UNMATCHED)).alias("matched_by"),
        coalesce(match["taxa"], lit(0)).alias("candidates"),
        when(match["taxa"] == 1, match["taxon"]).alias("cd_ref"),
    )


def match_cited_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match extra list entries to taxa, writing unresolved entries to the table `to_review`."""
    entries, taxref = read_tables(spark, data_dir, "extra_lists", "taxref")
    dataset = Dataset(spark, output_dir)
    matches = dataset.replace(
        "matches", match_entries(entries, taxref.dropna(subset="cd_ref"))
    )
    dataset.replace("to_review", matches.filter(col("cd_ref").isNull()))
    return matches.select("entry_id", "list_name", "matched_by", "candidates", "cd_ref")


def attach_extra_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flora checklist's taxa with a membership flag for each extra list."""
    entries, taxref = read_tables(spark, data_dir, "extra_lists", "taxref")
    flags = (
        when(bool_or(col("list_name") == name), YES).alias(name) for name in EXTRA_LISTS
    )
    memberships = (
        match_entries(entries, taxref.dropna(subset="cd_ref"))
        .groupBy("cd_ref")
        .agg(*flags, count("*").alias("entries"))
    )
    plants = FLORA.taxa(taxref).select("cd_ref", "lb_nom")
    return plants.join(memberships, "cd_ref", "left").fillna(0, subset="entries")


def suggest_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest all taxonomy names within an edit distance of 2 for each unmatched entry."""
    entries, taxref = read_tables(spark, data_dir, "extra_lists", "taxref")
    unmatched = match_entries(entries, taxref).filter(col("matched_by") == UNMATCHED)
    unmatched_names = materialize(
        unmatched.select("entry_id", "cited").dropna(), "misspelt"
    )
    names = taxref.withColumn("known", blank_to_null(normalise_name("lb_nom")))
    names = names.dropna(subset="known")
    fuzzy_matches = materialize(
        find_fuzzy_matches(unmatched_names.select("cited"), names.select("known")),
        "pairs",
    )
    suggestions = skew_aware_join(names, fuzzy_matches, "known", "inner")
    return skew_aware_join(
        unmatched_names, measured(suggestions), "cited", "inner"
    ).select("entry_id", "cd_nom", "cd_ref", "lb_nom", "distance")
