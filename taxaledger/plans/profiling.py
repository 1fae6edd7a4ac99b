"""Data profiling for a release: exact column statistics, sketches and a manual review sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lit,
    octet_length,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from taxaledger.functions.statuses import STATUS_KEY
from taxaledger.functions.text import is_present
from taxaledger.operators.frames import union_with_source, top_n_per_group
from taxaledger.operators.joins import skew_aware_join, measured
from taxaledger.sources.tables import read_table
from taxaledger.vocabulary import MISSING

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute one row of exact statistics per string column in a single scan."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    value, count = col("value"), col("count")
    # Add a zero count per column so that the columns of an empty table still appear in the profile.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(string_columns)), lit(None), lit(0)
    )
    grouped_values = df.unpivot([], string_columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    missing_checks = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "na_count": value == MISSING,
    }
    most_frequent = F.min(
        when(is_present(value), struct((-count).alias("rank"), value))
    )
    return (
        grouped_values.count()
        .union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            *(
                F.sum(when(check, count).otherwise(0)).alias(name)
                for name, check in missing_checks.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile taxonomy and register string columns, counting null, empty and 'NA' separately."""
    profiles = {
        table: profile_text_columns(read_table(spark, data_dir, table))
        for table in ("taxref", "bdc")
    }
    return union_with_source(profiles, "table_name").select(
        "table_name", *profiles["bdc"].columns
    )


def approx_taxa_per_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct taxa per status type and territory, merging HLL sketches for the totals."""
    keys = ["lb_type_statut", "lb_adm_tr"]
    grain = lit(["type_territory", "type", "territory", "all"])[grouping_id()]
    return (
        read_table(spark, data_dir, "bdc")
        .dropna(subset=STATUS_KEY)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            hll_sketch_agg("cd_ref", _HLL_PRECISION).alias("taxa"),
        )
        .cube(*keys)
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("status_rows"),
            hll_sketch_estimate(hll_union_agg("taxa")).alias("approx_taxa"),
        )
        .select("grain", *keys, "status_rows", "approx_taxa")
    )


def approx_remark_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remark size distribution per status type to show what drives export size."""
    size_bytes = octet_length("rq_statut")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        size_bytes, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "bdc")
        .filter(is_present("rq_statut"))
        .groupBy("lb_type_statut")
        .agg(
            F.count("*").alias("remarks"),
            F.sum(size_bytes).alias("total_bytes"),
            F.max(size_bytes).alias("max_bytes"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_frequent_remarks(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the boilerplate remarks that each make up at least `min_share` of all remarks.

    A frequent-items sketch returns a bounded set of candidates with no false negatives.
    Only those candidates are counted, which avoids shuffling the many unique remarks.
    """
    remarks_df = read_table(spark, data_dir, "bdc").filter(is_present("rq_statut"))
    remarks_df = remarks_df.withColumn("hash", xxhash64("rq_statut"))
    [candidate_hashes] = remarks_df.freqItems(["hash"], support=0.8 * min_share).first()
    return (
        remarks_df.filter(col("hash").isin(candidate_hashes))
        .groupBy("rq_statut", octet_length("rq_statut").alias("remark_bytes"))
        .agg(F.count("*").alias("approx_rows"))
        .filter(col("approx_rows") / max(remarks_df.count(), 1) >= min_share)
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a stratified review sample of up to `size` register rows per kingdom and status type.

    Rows are ranked by a seeded hash of their source position, so the sample is deterministic.
    `weight` is the number of source rows that each sampled row represents.
    """
    bdc = read_table(spark, data_dir, "bdc")
    df = bdc.select(
        "ord", "regne", "lb_type_statut", "cd_ref", "lb_adm_tr", "code_statut"
    )
    strata_keys = ["regne", "lb_type_statut"]
    stratum = struct(*strata_keys).alias("stratum")
    counts_df = (
        df.groupBy(*strata_keys)
        .count()
        .select(stratum, col("count").alias("stratum_rows"))
    )
    sample_key = xxhash64(lit(seed), "ord") / 2.0**64 + 0.5
    # Prefilter so only the lowest keys are sorted. The chance of too few rows passing is < 1e-80.
    is_candidate = sample_key * col("stratum_rows") <= 10 * size + 200
    joined_df = skew_aware_join(
        df.select("*", stratum), measured(counts_df), "stratum", "inner"
    )
    sample_df = top_n_per_group(
        joined_df.filter(is_candidate), strata_keys, [sample_key, "ord"], size
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return sample_df.select(*df.columns, "stratum_rows", weight.alias("weight"))
