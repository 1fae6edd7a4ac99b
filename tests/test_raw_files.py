"""Tests for malformed quoting and file encodings. All data and corruption are synthetic."""

from dataclasses import replace
from random import Random

import pytest

from taxaledger.plans.ingest import ingest_status_register, ingest_territories
from taxaledger.plans.raw_files import recover_register, transcode_files
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.delimited import Dialect
from taxaledger.sources.delivery import STANDARD_LAYOUT, Delivery
from tests.compare import assert_rows
from tests.plain_readers import decode_line, read_register

HEADER = ",".join(STANDARD_LAYOUT["bdc"].columns).upper()
UTF8_BOM = "\N{BYTE ORDER MARK}".encode()


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_file_layout(kind, encoding, **overrides):
    standard = STANDARD_LAYOUT[kind]
    return replace(
        standard, dialect=replace(standard.dialect, encoding=encoding), **overrides
    )


def make_malformed_register(seed):
    rng = Random(seed)
    fragments = ["é", " ", ",", '""', "\n", "\r\n", "\r", "null", "\n1,2,3,4,5,6,7,8\n"]

    def make_field():
        quoted = '"{}"'.format("".join(rng.choices(fragments, k=rng.randrange(3))))
        return rng.choice([quoted, "", "x", "-7", "null", "9" * 20])

    def make_record():
        text = ",".join(make_field() for _ in range(8))
        offset = rng.randrange(len(text))
        malformed = [
            f'{text[:offset]}"{text[offset:]}',
            text[:offset],
            text.replace('"', "", 1),
        ]
        # Each of these lines can both end a valid record and start a new one.
        chained = ',,,,,,,"\n' * rng.randrange(40) + '"'
        return rng.choice([*[text] * 7, *malformed, chained]) + rng.choice(
            ["\r\n", "\n", "\r"]
        )

    long_record = '1,,,,,,,"' + "line, with a comma\n" * 100 + '"\n'
    return f"{HEADER}\r\n{long_record}{''.join(make_record() for _ in range(500))}2,,,,,,,\"open\n"


@pytest.mark.parametrize("is_large", [False, True])
def test_malformed_csv_recovery_matches_sequential_reader(
    spark, tmp_path, configure, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1_500,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    text = make_malformed_register(is_large)
    split_offset = text.index("\n", len(text) // 2) + 1
    parts = {
        "1.csv": text[:split_offset].encode(),
        "2.csv": text[split_offset:].encode(),
    }
    expected = list(read_register(text))
    assert sum(first_line < last_line for first_line, last_line, *_ in expected) > 300
    assert sum(outcome == "quarantined" for _, _, outcome, *_ in expected) > 100

    output_dir = str(tmp_path / "out")
    assert_rows(
        recover_register(spark, write_files(tmp_path / "in", parts), output_dir),
        expected,
    )
    first_lines = [
        first_line for first_line, _, outcome, *_ in expected if outcome == "record"
    ]
    staged_df = Dataset(spark, output_dir).read("bdc")
    assert_rows(staged_df.select("ord", "first_line"), enumerate(first_lines, 1))


def test_unmatched_quote_quarantines_only_its_line(spark, tmp_path):
    remarks = ["plain", "plain", '"quoted"', '"two\nlines"']
    records = "".join(
        f"{n},,,,,,,{remarks[n % 4 if n > 20_000 else 0]}\n" for n in range(50_000)
    )
    input_dir = write_files(
        tmp_path / "in", {"bdc.csv": f'{HEADER}\n7,,,,,,,"x\n{records}'.encode()}
    )
    dataset = Dataset(spark, str(tmp_path / "out"))
    recover_register(spark, f"{input_dir}/bdc.csv", dataset.folder.path)
    assert_rows(
        dataset.read("bdc").select("ord", "cd_ref"), enumerate(range(50_000), 1)
    )
    quarantine_df = dataset.read("bdc_quarantine").select(
        "line_no", "reason", "line_text"
    )
    assert_rows(quarantine_df, [(2, "bad_quoting", '7,,,,,,,"x')])


def test_multiline_files_are_recovered_independently_with_declared_encoding(
    spark, tmp_path
):
    files = {
        "bdc/a.csv": b'CD_REF,RQ_STATUT\n1,"stray\n2,"c\x9cur\r\xe9t\xe9"\r\n3,"\x81\n"\n4,"open',
        "bdc/b.csv": b'RQ_STATUT,X,CD_REF\nclose"\n"a\nb",,5\n"a\nb",6\n',
    }
    layout = {"bdc": make_file_layout("bdc", "windows-1252", multiline=True)}
    delivery = Delivery.open(spark, write_files(tmp_path, files), layout=layout)
    assert_rows(
        delivery.records("bdc", ["cd_ref", "rq_statut"]),
        [("bdc/a.csv", 3, "2", "cœur\rété"), ("bdc/b.csv", 3, "5", "a\nb")],
    )
    assert_rows(
        delivery.unsound_lines().select("line_no", "reason", "raw_hex"),
        [
            (5, "bad_encoding", "332C22810A22"),
            *((n, "bad_quoting", None) for n in (2, 7, 2, 5, 6)),
        ],
    )


def test_quarantines_text_in_undeclared_encoding(spark, tmp_path):
    line = "1,Protection régionale"
    content = b"\n".join(
        [b"CD_REF,LB_TYPE_STATUT", line.encode("cp1252"), line.encode()]
    )
    input_dir = write_files(tmp_path / "in", {"bdc/a.csv": content})
    output_dir = str(tmp_path / "out")
    staged_df = ingest_status_register(spark, input_dir, output_dir)
    assert_rows(
        staged_df.select("ord", "lb_type_statut"), [(1, "Protection régionale")]
    )
    quarantine_df = (
        Dataset(spark, output_dir).read("bdc_quarantine").drop("file_kind", "file_name")
    )
    assert_rows(
        quarantine_df, [(2, "bad_encoding", None, line.encode("cp1252").hex().upper())]
    )


def test_transcoding_matches_python_codecs_for_every_byte(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    rng = Random(3)
    fragments = [character.encode() for character in "a é€😀\ufffd\ufeff"]
    fragments += [b"\xc0\x80", b"\xed\xa0\x80", b"\xf0\x9f"]
    lines = [b"\r%c." % byte for byte in range(256) if byte != ord("\n")]
    lines += [
        b"".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)
    ] + [b"end"]
    encodings = {"bdc": "UTF-8", "dep": "windows-1252", "lrn_n": "iso-8859-15"}
    variants = {
        "plain": (b"", b"\n", b"\n"),
        "mark": (UTF8_BOM, b"\r\n", b"\n"),
        "é": (UTF8_BOM, b"\n", b""),
    }
    files, expected = {}, []
    for kind, encoding in encodings.items():
        for variant, (bom, line_ending, last_line_ending) in variants.items():
            name, file_lines = f"{kind}/{variant}.csv", [bom + lines[0], *lines[1:]]
            files[name] = line_ending.join(file_lines) + last_line_ending
            expected += [
                (kind, name, n, *decode_line(b, encoding))
                for n, b in enumerate(file_lines, 1)
            ]
    layout = {
        kind: make_file_layout(kind, encoding) for kind, encoding in encodings.items()
    }
    assert_rows(
        transcode_files(spark, write_files(tmp_path, files), layout=layout), expected
    )


def test_ingest_jobs_read_a_transcoded_delivery(spark, tmp_path):
    content = (
        "DEP;ANC_REG;REG\nIsère;Rhône-Alpes;NA\n".encode("cp1252") + b"\x8d;;\nAin;;\n"
    )
    input_dir = write_files(tmp_path / "in", {"dep/a.csv": content})
    output_dir = str(tmp_path / "out")
    transcode_files(
        spark, input_dir, output_dir, {"dep": make_file_layout("dep", "windows-1252")}
    )
    expected = [(1, "Isère", "Rhône-Alpes", None), (2, "Ain", None, None)]
    assert_rows(ingest_territories(spark, output_dir), expected)
    quarantine_df = Dataset(spark, output_dir).read("encoding_quarantine")
    assert_rows(
        quarantine_df.select("file_name", "line_no", "raw_hex"),
        [("dep/a.csv", 3, "8D3B3B")],
    )


@pytest.mark.parametrize("encoding", ["UTF-16", "shift_jis", "cp037"])
def test_rejects_encodings_incompatible_with_bytewise_line_splitting(encoding):
    with pytest.raises(ValueError, match="single-byte"):
        Dialect(encoding=encoding)
