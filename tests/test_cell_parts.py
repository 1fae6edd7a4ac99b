"""Tests for chunked cell text, compared with slicing the fully aggregated cells."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from taxaledger.operators.cell_parts import build_cell_pieces, split_into_parts
from taxaledger.operators.cells import codes, aggregate_cells, remarks
from taxaledger.operators.scans import running_sums
from taxaledger.plans.long_cells import status_cell_parts
from taxaledger.specs import load_spec_sql
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.tables import make_df


@pytest.mark.parametrize("length", [1, 7, 1_000])
def test_parts_match_slices_of_aggregated_cell(spark, as_if_large, length):
    rng, match_all = Random(length), lit(True)
    texts = ["", None, "NA", " ", "é😀\r\n", "x" * 2_500, *map(str, range(20))]
    rows = [
        (rng.choice([None, 1, 1, 2]), 3 * n, *rng.choices(texts, k=2))
        for n in range(-20, 120)
    ]
    rows += [(3, 1, "", ""), (4, 4, "", None), (4, 7, "", None)]
    statuses = make_df(
        spark, "cd_ref bigint, ord bigint, code_statut string, rq_statut string", rows
    )
    cells = [
        codes("all", match_all),
        codes("once", match_all, distinct=True),
        remarks("remarks", match_all, " ; ", distinct=True),
    ]
    expected = [
        (taxon, cell.name, start // length + 1, text[start : start + length])
        for taxon, *cell_texts in to_tuples(
            aggregate_cells(statuses, ["cd_ref"], cells)
        )
        for cell, text in zip(cells, cell_texts)
        for start in range(0, len(text or ""), length)
    ]
    assert_rows(
        split_into_parts(build_cell_pieces(statuses, ["cd_ref"], cells), length),
        expected,
    )


def test_offsets_do_not_overflow_int32(spark):
    lengths = make_df(
        spark, "key int, ord bigint, stop int", [(1, n, 2**31 - 1) for n in range(3)]
    )
    expected = [(1, n, (n + 1) * (2**31 - 1)) for n in range(3)]
    assert_rows(running_sums(lengths, ["key"], "ord", "stop"), expected)


def test_status_cell_parts_match_sql_spec_with_short_part_length(
    spark, odd_dir, as_if_large
):
    query = load_spec_sql("status_cell_parts").replace("1000", "5").replace("999", "4")
    assert_matches_sql(status_cell_parts(spark, odd_dir, length=5), odd_dir, query)
