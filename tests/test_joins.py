"""Tests that join operators match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from taxaledger.operators.changes import apply_changes, build_change_log
from taxaledger.operators.joins import (
    join_combinations,
    fits_broadcast,
    null_safe_full_join,
    skew_aware_join,
)
from taxaledger.workspace import materialize
from tests.compare import assert_rows, to_tuples
from tests.tables import make_df


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in to_tuples(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_broadcast_depends_on_stored_size(spark):
    small, large = (materialize(spark.range(size), "sized") for size in (10, 200_000))
    assert fits_broadcast(small, 100_000)
    assert not fits_broadcast(large, 100_000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    keys = [1] * 40 + [None] * 20 + [4] * 10 + [2, 3]
    facts = make_df(
        spark, "key int, fact string", [(key, "same") for key in keys]
    ).repartition(7)
    dimension = make_df(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_rows(
        skew_aware_join(facts, dimension, "key", how),
        to_tuples(facts.join(dimension, "key", how)),
    )


def test_skew_aware_join_distributes_identical_rows_across_partitions(
    spark, as_if_large
):
    facts = spark.range(3200, numPartitions=32).select((col("id") * 0).alias("key"))
    dimension = make_df(spark, "key bigint, name string", [(0, "hot"), (1, "cold")])
    assert largest_partition_share(skew_aware_join(facts, dimension, "key")) < 0.5


def test_skew_aware_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(spark.range(1), spark.range(1), "id", "full")


def test_full_join_matches_null_keys_and_suffixes_overlapping_columns(spark):
    left = make_df(spark, "key bigint, code string", [(1, "a"), (None, "b")])
    right = make_df(spark, "key bigint, code string", [(2, "c"), (None, "d")])
    joined = null_safe_full_join(left, right, ["key"])
    assert joined.columns == ["key", "code_x", "code_y"]
    assert_rows(joined, [(1, "a", None), (2, None, "c"), (None, "b", "d")])


def test_join_combinations_returns_cartesian_product_per_key(spark):
    base_rows = [
        (1, "kept", "own", None),
        (2, "kept", None, None),
        (3, "alone", "own", "own"),
    ]
    base_df = make_df(spark, "key bigint, other string, a string, b string", base_rows)
    first_df = make_df(
        spark, "key bigint, a string", [(1, "x"), (2, None), (None, "p"), (None, "q")]
    )
    second_df = make_df(
        spark, "key bigint, b string", [(1, "y"), (4, "z")] + [(None, "r")] * 3
    )
    assert_rows(
        join_combinations(base_df, [first_df, second_df], ["key"]),
        [
            (1, "kept", "own", "y"),
            (1, "kept", "x", "y"),
            (2, "kept", None, None),
            (3, "alone", "own", "own"),
            (4, None, None, "z"),
            *[(None, None, "p", "r"), (None, None, "q", "r")] * 3,
        ],
    )


def test_join_combinations_distributes_hot_key_across_partitions(spark):
    base_df = make_df(spark, "key bigint, a string, b string", [(1, None, None)])
    first_df = make_df(spark, "key bigint, a string", [(None, "copy")] * 101)
    second_df = make_df(spark, "key bigint, b string", [(None, "copy")] * 67)
    combined = join_combinations(base_df, [first_df, second_df], ["key"])
    assert combined.count() == 101 * 67 + 1
    assert largest_partition_share(combined) < 0.5


def test_applying_change_log_yields_new_snapshot_and_is_idempotent(spark):
    schema = "key bigint, code string"
    old_df = make_df(spark, schema, [(1, None), (2, None), (3, "gone")])
    new_df = make_df(spark, schema, [(1, None), (2, ""), (4, "new")])
    change_log = build_change_log(old_df, new_df, ["key"])
    assert_rows(
        change_log, [("update", 2, ""), ("delete", 3, "gone"), ("insert", 4, "new")]
    )
    assert_rows(apply_changes(old_df, change_log, ["key"]), to_tuples(new_df))
    assert_rows(apply_changes(new_df, change_log, ["key"]), to_tuples(new_df))
