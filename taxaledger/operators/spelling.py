"""Fuzzy matching: find all string pairs within edit distance 2 without a cross join.

Each reference string is split into `NUM_SEGMENTS` segments. Two edits affect at most two segments,
so a misspelling contains all the others unchanged. Each reference is therefore assigned one bucket
per pair of excluded segments, keyed by the remaining segments, and a query string probes every
bucket it could have come from. No match is missed, and the number of buckets per string does not
depend on its length.

Strings in an oversized bucket, such as the varieties of one species, differ only in the two excluded
segments. These are split recursively until the buckets are small or cannot be split further.

Spark estimates the bucket entries to be no larger than their input, although each query expands to
hundreds. Shuffle joins are therefore forced, and only buckets present on both sides are kept.
"""

import math
from collections.abc import Sequence
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from taxaledger.functions.constants import constant_array
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import skew_aware_join, shuffle_join
from taxaledger.session import partitions_for
from taxaledger.workspace import materialize, materialize_and_count

MAX_EDITS = 2
NUM_SEGMENTS = 8

# Buckets with more strings than this, queries and references combined, are split further.
CROWDED_BUCKET = 100

# Each bucket entry is shuffled as just two numbers, so a task can handle many.
ENTRIES_PER_TASK = 2_000_000

_LENGTH_DELTAS = (-1, 0, 1)


def find_fuzzy_matches(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return the distinct string pairs with a Levenshtein `distance` of at most 2.

    Each input has one string column. The column names must differ and are preserved in the result.
    """
    text_cols = [*queries.columns, *references.columns]
    queries, references = (
        side.select(name, col(name).alias("rest"), lit(0).alias("bucket"))
        for side, name in zip((queries, references), text_cols, strict=True)
    )
    candidates = []
    while True:
        queries, references = _build_shared_buckets(queries, references)
        sizes = (
            union_tables([queries, references])
            .filter("divisible")
            .groupBy("bucket")
            .count()
        )
        oversized, oversized_count = materialize_and_count(
            sizes.filter(f"count > {CROWDED_BUCKET}"), "crowded"
        )
        final_entries = (
            skew_aware_join(side, oversized, "bucket", "left_anti")
            for side in (queries, references)
        )
        candidates.append(shuffle_join(*final_entries, "bucket", "inner"))
        if not oversized_count:
            break
        queries, references = (
            skew_aware_join(side, oversized, "bucket", "left_semi")
            for side in (queries, references)
        )

    distance = levenshtein(*text_cols, MAX_EDITS).alias("distance")
    pairs = union_tables(pairs.select(*text_cols, distance) for pairs in candidates)
    return pairs.filter(col("distance") >= 0).distinct()


def _build_shared_buckets(queries: DataFrame, references: DataFrame) -> list[DataFrame]:
    """Apply `_split` to both sides and materialize the entries in the buckets they share.

    Most references match no query, so the first pass shuffles a hash instead of the full string.
    """
    (queries, query_count), (references, reference_count) = (
        materialize_and_count(side.drop("divisible").distinct(), "texts")
        for side in (queries, references)
    )
    entry_count = math.comb(NUM_SEGMENTS, 2) * (
        len(_LENGTH_DELTAS) ** 2 * query_count + reference_count
    )
    num_partitions = partitions_for(
        references.sparkSession, entry_count, ENTRIES_PER_TASK
    )

    def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        sides = (
            side.repartition(num_partitions, key) for side in (left, right.select(key))
        )
        return shuffle_join(*sides, key, "left_semi")

    def repartition_for_split(df: DataFrame) -> DataFrame:
        # Partitions sized for the input strings would be too few for the exploded bucket entries.
        return df.repartition(num_partitions, *df.columns)

    text_hash = F.hash(*references.drop("bucket", "rest").columns).alias("_text")
    query_entries = _split(repartition_for_split(queries), _LENGTH_DELTAS)
    reference_entries = _split(repartition_for_split(references)).select(
        "bucket", text_hash
    )
    shared = materialize(
        semi_join(reference_entries, query_entries, "bucket"), "shared-buckets"
    )
    matched = semi_join(references.select("*", text_hash), shared, "_text").drop(
        "_text"
    )
    return [
        materialize(semi_join(side, shared, "bucket"), "buckets")
        for side in (query_entries, _split(matched))
    ]


def _split(df: DataFrame, length_deltas: Sequence[int] = (0,)) -> DataFrame:
    """Rehash `bucket` with all but two segments of `rest`; the excluded pair becomes the new `rest`.

    Each excluded segment may differ in length from the reference by any of `length_deltas`.
    """
    [text_col] = df.drop("bucket", "rest").columns
    splits = [
        (*segments, *deltas)
        for segments in combinations(range(NUM_SEGMENTS), 2)
        for deltas in product(length_deltas, repeat=2)
    ]
    first, second, first_delta, second_delta = (col("cut")[index] for index in range(4))
    total_delta = first_delta + second_delta
    reference_length = col("length") - total_delta

    def get_segment_start(segment: Column) -> Column:
        return (segment * reference_length / NUM_SEGMENTS).cast("int")

    boundaries = [
        lit(0),
        get_segment_start(first),
        get_segment_start(first + 1) + first_delta,
        get_segment_start(second) + first_delta,
        get_segment_start(second + 1) + total_delta,
        col("length"),
    ]
    parts = [
        col("rest").substr(start + 1, end - start)
        for start, end in pairwise(boundaries)
    ]
    key_parts = parts[0::2]
    excluded = concat(*parts[1::2])
    return (
        df.withColumn("length", length("rest"))
        .withColumn("cut", explode(constant_array(splits, "array<int>")))
        .select(
            text_col,
            xxhash64("bucket", reference_length, first, second, *key_parts).alias(
                "bucket"
            ),
            excluded.alias("rest"),
            (length(excluded) - total_delta > MAX_EDITS).alias("divisible"),
        )
    )
