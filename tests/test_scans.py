"""Tests for running aggregates, binary search, and line numbering without shuffling the text."""

from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from taxaledger import session
from taxaledger.folders import HadoopDirectory
from taxaledger.operators import line_blocks, scans
from taxaledger.operators.numbering import add_global_line_numbers
from taxaledger.operators.scans import count_up_to_sql, running_maxima, running_sums
from taxaledger.sources import quoting
from taxaledger.sources.delimited import Dialect
from taxaledger.sources.quoting import join_quoted_lines
from taxaledger.sources.text_files import read_ended_lines, read_records, split_records
from tests.compare import assert_rows
from tests.conditions import busiest_task, metered
from tests.tables import make_df


def test_running_aggregates_span_blocks_and_reset_per_key(spark, as_if_large):
    rng = Random(1)
    positions = sorted(rng.sample(range(-200, 200), 90))
    values = [None, *(rng.choice([None, rng.randrange(99)]) for _ in positions[1:])]
    rows = [(key, *row) for key in ("a", None) for row in zip(positions, values)]
    df = make_df(
        spark, "key string, position bigint, value bigint", rng.sample(rows, len(rows))
    )
    sums = list(accumulate(value or 0 for value in values))
    maxima = list(accumulate(values, lambda a, b: max({a, b} - {None}, default=None)))
    for scan, expected_values in ((running_sums, sums), (running_maxima, maxima)):
        expected = [
            (key, *row)
            for key in ("a", None)
            for row in zip(positions, expected_values)
        ]
        assert_rows(scan(df, ["key"], "position", "value"), expected)


@pytest.mark.parametrize("stride", [1, 1 << 20])
def test_blocks_are_distributed_evenly_across_partitions(spark, monkeypatch, stride):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 256)
    monkeypatch.setattr(scans, "BLOCK_BITS", 6)
    rows = [("a", index * stride, 1) for index in range(8_192)]
    df = make_df(spark, "key string, position bigint, value bigint", rows)
    sums_df = running_sums(df, ["key"], "position", "value")
    actual = sums_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:3] for row in actual) == [
        ("a", n * stride, n + 1) for n in range(len(rows))
    ]
    assert max(Counter(row.task for row in actual).values()) < 320


def test_binary_search_matches_bisect_right(spark):
    entries = [0, 3, 3, 4, 9, 10, 11, 20]
    rows = [(size, value) for size in range(9) for value in range(-1, 22)]
    df = make_df(spark, "size int, value int", rows)
    df = df.withColumn("entries", F.slice(lit(entries), 1, col("size")))
    actual_df = df.selectExpr(
        "size", "value", count_up_to_sql("entries", "value", len(entries))
    )
    assert_rows(
        actual_df,
        [(size, value, bisect_right(entries[:size], value)) for size, value in rows],
    )


def test_global_line_numbers_are_consecutive_despite_gaps(spark, monkeypatch):
    monkeypatch.setattr(line_blocks, "BLOCK_BITS", 5)
    rng = Random(2)
    sample_rates = {"a": 0.99, "b": 0.5, "c": 0.02}
    rows = [
        (name, line)
        for name in sample_rates
        for line in range(2, 500)
        if rng.random() < sample_rates[name]
    ]
    lines_df = make_df(
        spark, "file_name string, line_no bigint", rng.sample(rows, len(rows))
    )
    assert_rows(
        add_global_line_numbers(lines_df, "ord"),
        [(n, *row) for n, row in enumerate(rows, 1)],
    )
    assert add_global_line_numbers(lines_df.limit(0), "ord").count() == 0


def test_single_line_record_text_is_not_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1 << 20})
    rng = Random(3)
    records = [f'"{rng.randbytes(1_000).hex()}"' for _ in range(2_000)]
    records[7::100] = ['"a\nb"'] * 20
    file_size = (tmp_path / "text.csv").write_text(
        "".join(f"{record}\n" for record in records)
    )
    with metered(spark) as metrics:
        records_df = read_records(spark, str(tmp_path))
        assert_rows(
            records_df.select("record_no", "record_text"), enumerate(records, 1)
        )
        joined_df = join_quoted_lines(
            read_ended_lines(HadoopDirectory(spark, str(tmp_path)), ""), Dialect()
        )
        assert_rows(
            add_global_line_numbers(joined_df, "n").select("n", "line_text"),
            enumerate(records, 1),
        )
    assert 0 < metrics["shuffled"] < file_size / 20


def test_malformed_quote_recovery_avoids_task_skew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1_000, raising=False)
    monkeypatch.setattr(scans, "BLOCK_BITS", 6)
    # The records and their unmatched quotes are synthetic.
    records = ['"a";"b"'] * 12_000
    records[7::1_000], records[500::1_000] = ['"a";"b\nc"'] * 12, ['""a";"b"'] * 12
    (tmp_path / "text.csv").write_text("".join(f"{record}\n" for record in records))
    lines_df = read_ended_lines(HadoopDirectory(spark, str(tmp_path)), "")
    with busiest_task(spark) as max_task_metrics:
        joined_df = join_quoted_lines(lines_df, Dialect())
    assert_rows(
        add_global_line_numbers(joined_df, "n").select("n", "line_text"),
        enumerate(records, 1),
    )
    assert 0 < max_task_metrics["rows"] < 2_000


def test_quote_pairing_avoids_task_skew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(scans, "BLOCK_BITS", 6)
    records = ["id;remark", *(f'{index};"b\nc"' for index in range(3_000))]
    (tmp_path / "text.csv").write_text("".join(f"{record}\n" for record in records))
    lines_df = read_ended_lines(HadoopDirectory(spark, str(tmp_path)), "")
    with busiest_task(spark) as max_task_metrics:
        joined_df = join_quoted_lines(lines_df, Dialect())
    assert_rows(
        add_global_line_numbers(joined_df, "n").select("n", "line_text"),
        enumerate(records, 1),
    )
    assert 0 < max_task_metrics["rows"] < 1_500


def test_multiline_record_partitions_are_sized_by_uncompressed_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoting, "BYTES_PER_TASK", 200_000, raising=False)
    line = "long " * 200
    record = f'"{line}\n{line}"'
    (tmp_path / "text.csv").write_text(f"{record}\n" * 1_000)
    with busiest_task(spark) as max_task_metrics:
        records_df = split_records(spark, str(tmp_path))
        assert_rows(
            records_df, [(first, first + 1, record) for first in range(1, 2_000, 2)]
        )
    assert 0 < max_task_metrics["rows"] * len(line) < 300_000
