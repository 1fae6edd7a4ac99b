"""Tests for reading source tables and delivered files. The malformed lines are synthetic."""

import csv
import io
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import col, transform

from taxaledger.folders import HadoopDirectory
from taxaledger.operators.numbering import add_global_line_numbers
from taxaledger.plans.ingest import audit_delivered_numbers
from taxaledger.plans.raw_files import stage_multiline_register
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.delimited import Dialect
from taxaledger.sources.delivery import STANDARD_LAYOUT, Delivery
from taxaledger.sources.tables import SchemaError, conform_to_schema
from taxaledger.sources.text_files import read_lines
from tests.compare import assert_rows, to_tuples
from tests.tables import delivery_lines, make_df, write_tables


def open_delivery(spark, directory, files):
    return Delivery.open(
        spark, write_tables(directory, delivery_lines=delivery_lines(files))
    )


def test_conform_ignores_column_case_and_widens_integers(spark):
    df = make_df(spark, "extra string, CD_REF int", [("x", 1)])
    assert conform_to_schema(df, {"cd_ref": "bigint"}, "bdc").dtypes == [
        ("cd_ref", "bigint")
    ]


def test_conform_reports_all_schema_errors(spark):
    df = make_df(spark, "cd_ref double", [(1.0,)])
    with pytest.raises(SchemaError, match="bdc: cd_ref is double.*; regne is missing"):
        conform_to_schema(df, {"cd_ref": "bigint", "regne": "string"}, "bdc")


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("taxref", [None, "", "NA", "x", 'a""b', None]),
        ("bdc", [None, "", "NA", "x", 'a"b', None]),
        ("dep", ["null", None, None, "x", 'a""b', "null"]),
        ("lrr_paca_birds", [None, "", "NA", " x ", 'a"b', " null"]),
    ],
)
def test_each_source_kind_is_parsed_with_its_own_dialect(
    spark, tmp_path, kind, expected
):
    delimiter = STANDARD_LAYOUT[kind].dialect.delimiter
    fields = ["null", "", "NA", " x ", '"a""b"', '" null"']
    lines = [delimiter.join("ABCDEF"), delimiter.join(fields)]
    delivery = open_delivery(spark, tmp_path, {(kind, "file"): lines})
    assert_rows(delivery.records(kind, "abcdef"), [("file", 2, *expected)])


def test_malformed_line_is_quarantined_without_affecting_next_line(spark, tmp_path):
    lines = [
        "B;a;A",
        '1;"open;3',
        "1;2;3",
        "",
        "1;2",
        '1;x"y;3',
        '1; "x";3',
        '"4;";"";6',
    ]
    delivery = open_delivery(spark, tmp_path, {("lrn_n", "file"): lines})
    assert_rows(
        delivery.records("lrn_n", ["a", "b", "absent"]).drop("file_name"),
        [(3, "2", "1", None), (8, "", "4;", None)],
    )
    assert_rows(
        delivery.unsound_lines().select("line_no", "reason"),
        [
            (4, "empty_line"),
            (5, "wrong_width"),
            *[(n, "bad_quoting") for n in (2, 6, 7)],
        ],
    )


def test_parser_round_trips_standard_csv_writer_output(spark):
    rng = Random(4)
    records = [
        ["".join(rng.choices('a|" é', k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['"x' * 100_000, *[""] * 5_000])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerows(records)
    lines_df = make_df(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    dialect = Dialect("|", trim=False, undouble_quotes=True)
    values = transform(dialect.fields(col("line")), lambda field: dialect.value(field))
    assert [list(fields) for (fields,) in to_tuples(lines_df.select(values))] == records


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    data_dir = tmp_path / "livraison (été)"
    (data_dir / "lots").mkdir(parents=True)
    files = {"lots/oiseaux (hiver) a+b 5%.csv": "\n", "lots/étape.csv": "\r\n"}
    for name, newline in files.items():
        (data_dir / name).write_bytes(
            "".join(f"é{n}{newline}" for n in range(1, 501)).encode()
        )
    lines_df = read_lines(HadoopDirectory(spark, f"{data_dir}/"), "lots")
    assert_rows(lines_df, [(name, n, f"é{n}") for name in files for n in range(1, 501)])


def test_multiline_records_keep_their_first_line_number(spark, tmp_path):
    (tmp_path / "a.csv").write_text('CD_REF,RQ_STATUT\n1,"never closed\n2,plain\n')
    records = '3,"one\n\n""two""\nthree"\n4,"x\r\n\ry"\r\n5,z\n'
    (tmp_path / "b.csv").write_text(f"CD_REF,RQ_STATUT\n{records}")
    layout = {"bdc": replace(STANDARD_LAYOUT["bdc"], pattern="*.csv", multiline=True)}
    delivery = Delivery.open(spark, str(tmp_path), layout=layout)
    assert_rows(
        delivery.records("bdc", ["rq_statut"]),
        [
            ("a.csv", 3, "plain"),
            ("b.csv", 2, 'one\n\n"two"\nthree'),
            ("b.csv", 6, "x\r\n\ry"),
            ("b.csv", 9, "z"),
        ],
    )


def test_multiline_register_preserves_line_breaks(spark, tmp_path):
    input_dir = tmp_path / "register"
    input_dir.mkdir()
    # The first record is split across two part files, inside a quoted field.
    (input_dir / "1.csv").write_bytes(b'CD_REF,RQ_STATUT\r\n1,"a\r\n""b""\r\n')
    (input_dir / "2.csv").write_bytes(b'\r\nc"\r\nnull," d\re "\r\n')
    (input_dir / "3.csv").write_bytes(b'3,"\n"\r\ntoo,many,fields\r\n4,""\r\n')
    dataset = Dataset(spark, str(tmp_path / "staged"))
    staged_df = stage_multiline_register(str(input_dir), dataset)
    assert_rows(
        staged_df.select("ord", "first_line", "last_line", "cd_ref", "rq_statut"),
        [
            (1, 2, 5, 1, 'a\r\n"b"\r\n\r\nc'),
            (2, 6, 7, None, "d\re"),
            (3, 8, 9, 3, "\n"),
            (4, 11, 11, 4, ""),
        ],
    )
    assert_rows(
        dataset.read("bdc_quarantine").select("line_no", "reason"),
        [(10, "wrong_width")],
    )


def test_valid_lines_are_numbered_without_gaps_or_range_partitioning(
    spark, as_if_large
):
    positions = [
        (name, line)
        for name in "Baé"
        for line in (2, 3, 70_000, 300_000, 300_001, 2**33)
    ]
    lines_df = make_df(
        spark, "file_name string, line_no bigint", positions
    ).repartition(3)
    numbered_df = add_global_line_numbers(lines_df, "ord")
    assert_rows(
        numbered_df, [(n, *position) for n, position in enumerate(positions, 1)]
    )
    assert (
        "rangepartitioning"
        not in numbered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_audit_reports_numbers_that_are_not_plain_digits(spark, tmp_path):
    ids = ["12", "null", "", '" 1e+05 "', "129746.5", "-3", "1,5", "1e999", "1d"]
    lines = delivery_lines(
        {("lrr_aura", "a.csv"): ["cd_NOM;x", *(f"{text};1.5" for text in ids)]}
    )
    audit_df = audit_delivered_numbers(
        spark, write_tables(tmp_path, delivery_lines=lines)
    )
    assert_rows(
        audit_df.select("line_no", "field_text", "value", "outcome"),
        [
            (5, "1e+05", 100_000.0, "whole"),
            (6, "129746.5", 129_746.5, "fraction"),
            (7, "-3", -3.0, "whole"),
            *((n, text, None, "not_a_number") for n, text in enumerate(ids[6:], 8)),
        ],
    )


def test_open_raises_when_directory_has_no_delivery(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no delivery"):
        Delivery.open(spark, str(tmp_path))


def test_open_raises_when_source_kind_has_no_files(spark, tmp_path):
    (tmp_path / "lrn_n").mkdir()
    with pytest.raises(FileNotFoundError, match="no lrn_n file"):
        Delivery.open(spark, str(tmp_path), ["lrn_n"])


def test_open_raises_when_locale_cannot_encode_accented_file_names(spark, tmp_path):
    jvm_system = spark._jvm.System
    original_encoding = jvm_system.setProperty("sun.jnu.encoding", "ANSI_X3.4-1968")
    try:
        with pytest.raises(RuntimeError, match="accented names"):
            Delivery.open(spark, str(tmp_path))
    finally:
        jvm_system.setProperty("sun.jnu.encoding", original_encoding)
