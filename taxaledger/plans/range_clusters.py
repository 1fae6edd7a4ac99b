"""Cluster taxa by the regions in which they have statuses to reveal biogeographic patterns.

A taxon's profile is the sparse unit vector over its regions. Many taxa share a profile, so k-means
runs on the distinct profiles, weighted by taxon count.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, size, sqrt, when

from taxaledger.functions.aggregates import collect_sorted_set
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.territories import region_names, expand_to_regions
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_tables
from taxaledger.vocabulary import REGIONAL_STATUS_TYPES
from taxaledger.workspace import materialize, materialize_and_count

_PROFILES_PER_TASK = 4_000
_SEED = 1


def cluster_taxa_by_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_clusters: int = 5,
) -> DataFrame:
    """Return each taxon's `cluster` and squared `distance` to the cluster centroid.

    Also publishes `cluster_profiles`, with one row per cluster and region where the centroid is
    nonzero.
    """
    bdc, dep = read_tables(spark, data_dir, "bdc", "dep")
    ranges_df = materialize(
        expand_to_regions(bdc.dropna(subset="cd_ref"), dep, *REGIONAL_STATUS_TYPES)
        .filter(col("level") != "department")
        .groupBy("cd_ref")
        .agg(collect_sorted_set("region").alias("range")),
        "ranges",
    )
    profiles_df = ranges_df.groupBy("range").agg(count("*").alias("taxa"))
    assignments_df = materialize(
        _assign_clusters(profiles_df, region_names(dep), num_clusters), "assigned"
    )

    entries_df = assignments_df.select("*", explode("range").alias("region"))
    entries_df = entries_df.withColumn("entry", 1 / sqrt(size("range")))
    centroids_df = (
        entries_df.groupBy("cluster", "region")
        .agg(F.sum(col("entry") * col("taxa")).alias("total"))
        .join(
            assignments_df.groupBy("cluster").agg(F.sum("taxa").alias("cluster_taxa")),
            "cluster",
        )
        .selectExpr(
            "cluster", "cluster_taxa", "region", "total / cluster_taxa AS mean_entry"
        )
    )
    centroids_df = Dataset(spark, output_dir).replace("cluster_profiles", centroids_df)

    # Profiles have unit norm, so the expanded squared distance needs only a profile's own regions.
    mean_entry = col("mean_entry")
    cluster_window = Window.partitionBy("cluster")
    centroids_df = centroids_df.withColumn(
        "mean_square", F.sum(mean_entry * mean_entry).over(cluster_window)
    )
    squared_distance = 1 - 2 * F.sum(col("entry") * mean_entry) + F.max("mean_square")
    distances_df = (
        skew_aware_join(entries_df, centroids_df, ["cluster", "region"])
        .groupBy("range", "cluster", "taxa")
        .agg(greatest(squared_distance, lit(0.0)).alias("distance"))
    )
    return skew_aware_join(
        ranges_df, materialize(distances_df, "placed"), "range", frequency="taxa"
    ).select("cd_ref", size("range").alias("regions"), "cluster", "distance")


def _assign_clusters(
    profiles_df: DataFrame, vocabulary: list[str], num_clusters: int
) -> DataFrame:
    """Assign a `cluster` to each profile, leaving no cluster empty if there are enough profiles."""
    profiles_df, num_profiles = materialize_and_count(profiles_df, "profiles")
    if num_profiles <= num_clusters:
        return _fill_empty_clusters(
            profiles_df.withColumn("cluster", lit(0)), num_clusters
        )
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    features_df = profiles_df.repartition(
        1 + num_profiles // _PROFILES_PER_TASK, "range"
    )
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "range", "held"
    ).transform(features_df.sortWithinPartitions("range"))
    features_df = Normalizer(inputCol="held", outputCol="features").transform(
        features_df
    )
    model = KMeans(
        k=num_clusters, weightCol="taxa", predictionCol="cluster", seed=_SEED
    ).fit(features_df)
    return _fill_empty_clusters(
        model.transform(features_df).drop("held", "features"), num_clusters
    )


def _fill_empty_clusters(assignments_df: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign one profile to each empty cluster without emptying any other cluster."""
    anchors_df = assignments_df.groupBy("cluster").agg(F.min("range").alias("range"))
    empty_clusters = sorted(
        set(range(num_clusters))
        - {row.cluster for row in anchors_df.take(num_clusters)}
    )
    if not empty_clusters:
        return assignments_df
    rows_to_move = (
        assignments_df.join(anchors_df, "range", "left_anti")
        .orderBy("range")
        .take(len(empty_clusters))
    )
    cluster = col("cluster")
    for cluster_id, row in zip(empty_clusters, rows_to_move):
        cluster = when(col("range") == lit(row.range), cluster_id).otherwise(cluster)
    return assignments_df.withColumn("cluster", cluster)
