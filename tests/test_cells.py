"""Tests for ordered string aggregation and sorted list collection."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from taxaledger.operators.cells import (
    BLOCK_BITS,
    build_cell_fragments,
    codes,
    aggregate_cells,
    flag,
    remarks,
    collect_sorted_lists,
)
from tests.compare import assert_rows, to_tuples
from tests.tables import make_df

SCHEMA = "cd_ref bigint, ord bigint, code_statut string, rq_statut string"


def make_all_cell_types():
    match_all = lit(True)
    return [
        codes("codes", match_all),
        remarks("remarks", match_all),
        codes("first_codes", match_all, distinct=True),
        remarks("first_remarks", match_all, " ; ", distinct=True),
        flag("flag", match_all),
    ]


def test_aggregate_cells_handles_nulls_empty_strings_and_duplicates(spark):
    values = {1: ["b", None, "a", "b", ""], 2: [None, "NA", None], None: [""]}
    rows = [
        (key, n, text, text)
        for key, texts in values.items()
        for n, text in enumerate(texts)
    ]
    actual = aggregate_cells(
        make_df(spark, SCHEMA, rows[::-1]), ["cd_ref"], make_all_cell_types(), "rows"
    )
    assert_rows(
        actual,
        [
            (1, "b, NA, a, b, ", "b, a, b", "b, NA, a, ", "b ; a", "Oui", 5),
            (2, "NA, NA, NA", "NA", "NA, NA", "NA", "Oui", 3),
            (None, "", None, "", None, "Oui", 1),
        ],
    )


def test_drops_keys_matching_no_cell_condition(spark):
    df = make_df(spark, SCHEMA, [(1, 1, "LC", None), (2, 2, None, None)])
    actual = aggregate_cells(
        df, ["cd_ref"], [codes("codes", col("code_statut") == "LC")]
    )
    assert_rows(actual, [(1, "LC")])


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.dictionaries(
        st.integers(-(4 << BLOCK_BITS), 4 << BLOCK_BITS),
        st.tuples(
            st.sampled_from([1, 2, None]),
            st.sampled_from(["a", "b", "NA", " ", "", None]),
        ),
        min_size=20,
        max_size=80,
    )
)
def test_cells_preserve_source_order_regardless_of_partitioning(spark, by_position):
    rows = [
        (key, position, text, text) for position, (key, text) in by_position.items()
    ]
    actual = aggregate_cells(
        make_df(spark, SCHEMA, rows).repartition(5), ["cd_ref"], make_all_cell_types()
    )

    def build_expected_row(key):
        texts = [
            text for _, (row_key, text) in sorted(by_position.items()) if row_key == key
        ]
        distinct_texts = list(dict.fromkeys(texts))
        return (
            key,
            ", ".join("NA" if text is None else text for text in texts),
            ", ".join(filter(None, texts)) or None,
            ", ".join("NA" if text is None else text for text in distinct_texts),
            " ; ".join(filter(None, distinct_texts)) or None,
            "Oui",
        )

    assert_rows(
        actual, map(build_expected_row, {key for key, _ in by_position.values()})
    )


def test_hot_key_is_preaggregated_into_bounded_fragments(spark):
    block_size = 1 << BLOCK_BITS
    code = (col("id") % 3).cast("string")
    df = spark.range(3 * block_size).select(
        lit(1).alias("cd_ref"), col("id").alias("ord"), code.alias("code_statut")
    )
    cells = [codes("all", lit(True)), codes("first", lit(True), distinct=True)]
    fragments = build_cell_fragments(df, ["cd_ref"], cells)
    assert_rows(fragments.select("source_rows"), [(block_size,), (0,)] * 3)
    assert_rows(
        aggregate_cells(df, ["cd_ref"], cells),
        [(1, ", ".join("012" * block_size), "0, 1, 2")],
    )


def test_distinct_remarks_of_hot_key_are_preaggregated_into_fragments(spark):
    df = spark.range(200_000).selectExpr(
        "1 AS cd_ref", "id AS ord", "string(id) AS rq_statut"
    )
    cells = [remarks("each", lit(True), distinct=True)]
    assert build_cell_fragments(df, ["cd_ref"], cells).count() == 4
    assert_rows(
        aggregate_cells(df, ["cd_ref"], cells),
        [(1, ", ".join(map(str, range(200_000))))],
    )


def test_collect_sorted_lists(spark):
    rows = [("hot", n, "éaZ"[n % 3], 2) for n in range(600, 0, -1)] + [
        (None, None, None, 1)
    ]
    df = make_df(spark, "key string, id bigint, name string, weight bigint", rows)
    actual = collect_sorted_lists(
        df, ["key"], {"ids": "id", "names": "name"}, sums=["weight"]
    )
    assert_rows(
        actual,
        [("hot", tuple(range(1, 601)), ("Z", "a", "é"), 1200), (None, (), (), 1)],
    )


@pytest.mark.parametrize("frequent", [[], [1], [None, 2]])
def test_specifying_hot_keys_does_not_change_results(spark, frequent):
    values = {
        1: ["b", None, "a", "b", ""],
        2: [None, "NA", None],
        3: [None],
        None: ["é", "", "Z"],
    }
    rows = [
        (key, n, text, text)
        for key, texts in values.items()
        for n, text in enumerate(texts)
    ]
    df = make_df(spark, SCHEMA, [*rows[::-1], *rows[:2]]).repartition(3)
    cells = [
        codes("some", col("code_statut") == "b", distinct=True),
        *make_all_cell_types(),
    ]
    for selected_cells in (cells, cells[:1]):
        args = df, ["cd_ref"], selected_cells, "rows"
        assert_rows(aggregate_cells(*args, frequent), to_tuples(aggregate_cells(*args)))
    args = df, ["cd_ref"], {"codes": "code_statut", "places": "ord"}, ["ord"]
    assert_rows(
        collect_sorted_lists(*args, frequent), to_tuples(collect_sorted_lists(*args))
    )
