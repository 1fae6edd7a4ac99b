"""Compare regional indicator species lists and recommend taxa that each list may be missing.

Both jobs use a small co-occurrence table with the number of taxa shared by each pair of lists.
It is pre-aggregated within each task from the distinct list combinations, so per-taxon region
pairs are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, explode, lit, try_divide, when

from taxaledger.functions.aggregates import collect_sorted_set
from taxaledger.functions.statuses import has_status_type
from taxaledger.functions.taxa import is_accepted
from taxaledger.operators.frames import top_n_per_group
from taxaledger.operators.joins import skew_aware_join, shuffle_join
from taxaledger.operators.numbering import add_row_numbers
from taxaledger.operators.territories import (
    join_territories,
    regions,
    expand_to_regions,
)
from taxaledger.sources.tables import read_tables
from taxaledger.vocabulary import ZNIEFF_DETERMINANT, MAINLAND_PRESENCE_CODES
from taxaledger.workspace import materialize

_RIDGE_PENALTY = 10.0


def count_co_occurrences(signal_sets: DataFrame) -> DataFrame:
    """Count the taxa `shared` by each signal pair (`a`, `b`), given a `count` per `signals` set."""
    return (
        signal_sets.withColumn("a", explode("signals"))
        .withColumn("b", explode("signals"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared"))
    )


def region_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Jaccard similarity of regional indicator lists to guide harmonisation."""
    bdc, dep = read_tables(spark, data_dir, "bdc", "dep")
    signals = collect_sorted_set("region").alias("signals")
    by_taxon = expand_to_regions(
        bdc.dropna(subset="cd_ref"), dep, ZNIEFF_DETERMINANT
    ).groupBy("cd_ref")
    # Add the set of all regions with a zero count so that pairs with no overlap still get a row.
    all_regions = regions(dep).agg(signals, lit(0).alias("count"))
    signal_sets = (
        by_taxon.agg(signals).groupBy("signals").count().unionByName(all_regions)
    )
    shared = col("shared")
    list_size = F.max(when(col("a") == col("b"), shared))
    return (
        count_co_occurrences(signal_sets)
        .select(
            col("a").alias("region_a"),
            col("b").alias("region_b"),
            list_size.over(Window.partitionBy("a")).alias("taxa_a"),
            list_size.over(Window.partitionBy("b")).alias("taxa_b"),
            shared,
        )
        .filter(col("region_a") < col("region_b"))
        .withColumn(
            "jaccard", try_divide(shared, col("taxa_a") + col("taxa_b") - shared)
        )
    )


def fit_listing_weights(taxa: DataFrame) -> DataFrame:
    """Fit the `weight` of each `signal` as a predictor of each positive `target` signal.

    The weights are ridge regression coefficients, solved in closed form from the co-occurrence
    matrix (Steck, "Embarrassingly Shallow Autoencoders for Sparse Data", 2019). The size of the
    matrix depends only on the number of regions.
    """
    co_occurrences = count_co_occurrences(taxa.groupBy("signals").count()).toArrow()
    a, b, shared = (column.to_numpy() for column in co_occurrences.columns)
    signals = np.unique(a)
    gram = _RIDGE_PENALTY * np.eye(len(signals))
    gram[np.searchsorted(signals, a), np.searchsorted(signals, b)] += shared
    inverse = np.linalg.inv(gram)
    weights = np.eye(len(signals)) - inverse / np.diag(inverse)
    rows, columns = np.nonzero(np.broadcast_to(signals > 0, weights.shape))
    table = {
        "signal": signals[rows],
        "target": signals[columns],
        "weight": weights[rows, columns],
    }
    return materialize(taxa.sparkSession.createDataFrame(pa.table(table)), "weights")


def suggest_indicators(
    bdc: DataFrame, dep: DataFrame, taxref: DataFrame, size: int
) -> DataFrame:
    """Return the top `size` taxa missing from each region's indicator list, ranked by score.

    Candidates are accepted mainland taxa listed by other regions (counted in `listed_in`). `score`
    roughly estimates the probability of being listed, and `known_in_region` indicates whether the
    taxon already has another status in the region. Regions without a list get no suggestions, as
    they have no training data.
    """
    # Encode signals as +region number for an indicator listing, -region number for other statuses.
    region_index = add_row_numbers(regions(dep).select("region"), ["region"], "target")
    statuses = expand_to_regions(bdc.dropna(subset="cd_ref"), dep)
    signal, target = col("signal"), col("target")
    taxon_signals = collect_sorted_set(
        when(has_status_type(ZNIEFF_DETERMINANT), target).otherwise(-target)
    )
    taxa = join_territories(statuses, region_index, "region").groupBy("cd_ref")
    taxa = materialize(taxa.agg(taxon_signals.alias("signals")), "signals")

    mainland_taxa = taxref.filter(
        is_accepted() & col("fr").isin(*MAINLAND_PRESENCE_CODES)
    )
    with_counts = taxa.withColumn(
        "listed_in", F.size(F.filter("signals", lambda x: x > 0))
    )
    eligible_taxa = shuffle_join(
        with_counts.filter("listed_in > 0"), mainland_taxa, "cd_ref", "inner"
    )
    features = eligible_taxa.withColumn("signal", explode("signals"))
    scored = (
        skew_aware_join(features, fit_listing_weights(taxa), "signal")
        .groupBy("cd_ref", "lb_nom", "listed_in", "target")
        .agg(
            bool_or(signal == target).alias("listed"),
            bool_or(signal == -target).alias("known_in_region"),
            F.round(F.sum("weight"), 12).alias("score"),
        )
    )
    candidates = join_territories(scored.filter("NOT listed"), region_index, "target")
    ranked = top_n_per_group(candidates, ["region"], [desc("score"), "cd_ref"], size)
    explanation_columns = ["listed_in", "known_in_region", "score"]
    return ranked.select("region", "position", "cd_ref", "lb_nom", *explanation_columns)


def suggest_znieff_regions(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Suggest taxa that each region's indicator list may be missing, based on other regions."""
    return suggest_indicators(
        *read_tables(spark, data_dir, "bdc", "dep", "taxref"), size
    )
