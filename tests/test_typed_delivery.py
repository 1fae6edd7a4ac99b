"""Tests for loading a delivery with schema inference. The input files are synthetic."""

import pytest

from taxaledger.plans import typed_delivery
from taxaledger.plans.typed_delivery import load_typed_delivery, typed_table_name
from taxaledger.sinks.dataset import Dataset
from tests.compare import assert_rows
from tests.tables import delivery_lines, write_tables


def load(spark, directory, files):
    data_dir = write_tables(directory / "in", delivery_lines=delivery_lines(files))
    return load_typed_delivery(spark, data_dir, str(directory)), Dataset(
        spark, str(directory)
    )


def test_differing_headers_merge_into_one_typed_table(spark, tmp_path):
    files = {
        ("bdc", "a"): [
            "ID,Seen,Note,Void,id",
            '" -7 ",TRUE,"a ""b""",,x',
            "null,, ,null,x",
            "cut",
        ],
        ("bdc", "b"): ["area,ID", f"+5,{10**18 - 1}", ".5,3", ".5,3"],
        ("dep", "c"): ["DEP;size", "null;NA", ";5."],
    }
    _, dataset = load(spark, tmp_path, files)
    register_df = (dataset / "typed").read("bdc")
    types = {"area": "double", "id": "bigint", "seen": "boolean", "note": "string"}
    types["void"] = "string"
    assert register_df.dtypes == [
        ("_file_name", "string"),
        ("_line_no", "bigint"),
        *types.items(),
    ]
    assert register_df.schema["void"].metadata == {"inferred_type": "empty"}
    assert_rows(
        register_df,
        [
            ("a", 2, None, -7, True, 'a "b"', None),
            ("a", 3, None, None, None, "", None),
            ("b", 2, 5.0, 10**18 - 1, None, None, None),
            *(("b", line, 0.5, 3, None, None, None) for line in (3, 4)),
        ],
    )
    assert_rows(
        (dataset / "typed").read("dep"), [("c", 2, "null", None), ("c", 3, None, 5.0)]
    )
    assert_rows(
        dataset.read("typed_quarantine").select("line_no", "reason"),
        [(4, "wrong_width")],
    )


def test_last_row_widens_inferred_types_and_reload_overwrites_table(spark, tmp_path):
    lines = ["a;b;c", *(f"{n};{n};true" for n in range(30_000))]
    cases = {"1;1;false": "bigint bigint boolean", "1e3;n/a;1": "double string string"}
    for last_line, expected_types in cases.items():
        _, dataset = load(
            spark,
            tmp_path,
            {("lrn_n", "a"): lines, ("lrn_n", "b"): ["A;B;C", last_line]},
        )
        typed_df = (dataset / "typed").read("lrn_n")
        assert [
            data_type for _, data_type in typed_df.dtypes[2:]
        ] == expected_types.split()
        assert typed_df.count() == 30_001


def test_accepts_arbitrary_column_and_source_kind_names(spark, tmp_path):
    names = ["", "a.b", "`", "_line_no", "file_name", "fields", " é (%) "]
    cells_df, dataset = load(
        spark, tmp_path, {("../X y", "f"): [";".join(names), "0;1;2;3;4;5;6"]}
    )
    assert_rows(
        cells_df.select("line_no", "column_name", "long_value"),
        zip([2] * 7, names, range(7)),
    )
    typed_df = (dataset / "typed").read(typed_table_name("../X y"))
    assert typed_df.columns == ["_file_name", "__line_no", *names]


def test_accepts_empty_delivery_and_rejects_too_many_columns(
    spark, tmp_path, monkeypatch
):
    assert load(spark, tmp_path, {})[0].count() == 0
    monkeypatch.setattr(typed_delivery, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="more than 2 columns"):
        load(spark, tmp_path, {("dep", "f"): ["a;b;c"]})
