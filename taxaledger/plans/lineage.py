"""Jobs that traverse the taxonomy graph along its accepted-name and parent links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, when

from taxaledger.functions.logic import first_match, holds
from taxaledger.functions.statuses import is_mainland, has_status_type
from taxaledger.functions.taxa import is_accepted
from taxaledger.functions.text import is_present
from taxaledger.operators.cells import codes, aggregate_cells, flag
from taxaledger.operators.frames import union_with_source
from taxaledger.operators.graphs import (
    REACHED,
    connected_components,
    descendant_sums,
    follow_links,
    sum_over_descendants,
)
from taxaledger.operators.joins import skew_aware_join, shuffle_join
from taxaledger.plans.standing import summarise_national_statuses
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.vocabulary import GENUS, NATIONAL_PROTECTION, SPECIES
from taxaledger.workspace import materialize


def resolve_synonym_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve synonym chains to their accepted name, reporting dangling references and cycles."""
    traversals = follow_links(
        read_table(spark, data_dir, "taxref"), "cd_nom", "cd_ref", is_accepted()
    )
    return traversals.select(
        "cd_nom",
        _label_ending("resolved").alias("outcome"),
        col("goal").alias("accepted_id"),
        "hops",
    )


def taxon_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted taxon with its ancestors (nearest first), species and genus."""
    taxa = read_table(spark, data_dir, "taxref").filter(is_accepted())
    rank_conditions = {
        "species_id": col("rang") == SPECIES,
        "genus_id": col("rang") == GENUS,
    }
    return sum_over_descendants(taxa, "cd_ref", "cd_sup", rank_conditions).select(
        "cd_ref",
        col("path").alias("ancestors"),
        size("path").alias("depth"),
        _label_ending("root").alias("ending"),
        *rank_conditions,
    )


def inherit_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate national protection to descendants, giving each taxon its nearest source."""
    taxref, bdc = read_tables(spark, data_dir, "taxref", "bdc")
    is_protected = has_status_type(NATIONAL_PROTECTION) & is_mainland()
    cells = [
        flag("protected", is_protected),
        codes("pn", is_protected & is_present("code_statut"), distinct=True),
    ]
    protections = materialize(aggregate_cells(bdc, ["cd_ref"], cells), "protected")
    taxa = shuffle_join(taxref.filter(is_accepted()), protections, "cd_ref")
    protected_taxa = (
        follow_links(taxa, "cd_ref", "cd_sup", col("protected").isNotNull())
        .filter(col("ending") == REACHED)
        .withColumnRenamed("goal", "source_id")
    )
    inherited = skew_aware_join(
        protected_taxa, protections.selectExpr("cd_ref AS source_id", "pn"), "source_id"
    )
    return inherited.select("cd_ref", "source_id", "hops", "pn")


def descendant_threat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descendant taxa, species and threatened taxa of each accepted non-leaf taxon."""
    taxref, bdc = read_tables(spark, data_dir, "taxref", "bdc")
    taxa = taxref.filter(is_accepted())
    metrics = {
        "descendants": lit(1),
        "species": holds(col("rang") == SPECIES),
        "threatened": holds("threatened"),
    }
    with_metrics = shuffle_join(
        taxa, summarise_national_statuses(bdc), "cd_ref"
    ).withColumns(metrics)
    counts = descendant_sums(with_metrics, "cd_ref", "cd_sup", list(metrics)).filter(
        "descendants > 0"
    )
    return shuffle_join(
        taxa.select("cd_ref", "rang", "lb_nom"), counts, "cd_ref", "inner"
    )


def taxon_concept_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names linked in either release into connected components to find splits and merges."""
    old_taxref, new_taxref = read_tables(spark, data_dir, "taxref_prev", "taxref")
    releases = {"old_taxa": old_taxref, "new_taxa": new_taxref}
    combined = union_with_source(releases, "release")
    accepted_counts = (
        count_if(is_accepted() & (col("release") == r)).alias(r) for r in releases
    )
    names = materialize(combined.groupBy("cd_nom").agg(*accepted_counts), "names")

    synonym_edges = combined.filter(~is_accepted()).selectExpr(
        "cd_nom AS a", "cd_ref AS b"
    )
    valid_edges = skew_aware_join(
        synonym_edges, names.selectExpr("cd_nom AS b"), "b", "left_semi"
    )
    components = connected_components(valid_edges).withColumnRenamed("id", "cd_nom")
    members = names.join(components, "cd_nom", "left").select(
        "cd_nom", coalesce("component", "cd_nom").alias("group_id"), *releases
    )
    members = materialize(members, "grouped")

    old_count = col("old_taxa")
    new_count = col("new_taxa")
    change_kind = first_match(
        {
            "unaccepted": (old_count == 0) & (new_count == 0),
            "new": old_count == 0,
            "gone": new_count == 0,
            "stable": (old_count == 1) & (new_count == 1),
            "split": old_count == 1,
            "merged": new_count == 1,
        },
        default="reshuffled",
    )
    group_counts = members.groupBy("group_id").agg(
        count("*").alias("group_size"), *(F.sum(name).alias(name) for name in releases)
    )
    return skew_aware_join(
        members.select("cd_nom", "group_id"), group_counts, "group_id"
    ).select("cd_nom", "group_id", "group_size", *releases, change_kind.alias("kind"))


def _label_ending(reached_label: str) -> Column:
    """Return the traversal's `ending`, replacing `REACHED` with a job-specific label."""
    return when(col("ending") == REACHED, reached_label).otherwise(col("ending"))
