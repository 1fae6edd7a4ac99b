"""Tests for cross-partition ordering: row numbering, dictionary encoding and validity periods."""

from itertools import groupby
from random import Random

from pyspark.sql.functions import col, desc

from taxaledger.operators.encoding import build_dictionaries, decode, encode
from taxaledger.operators.numbering import add_row_numbers
from taxaledger.operators.periods import build_validity_periods
from tests.compare import assert_rows
from tests.tables import make_df


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(1000).repartition(6)
    assert_rows(
        add_row_numbers(df, [desc("id")], "n"),
        [(1000 - id_, id_) for id_ in range(1000)],
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert_rows(add_row_numbers(spark.range(0), ["id"], "n"), [])


def test_dictionary_encoding_uses_french_collation_and_round_trips(spark, as_if_large):
    names = ["Zèbre", "Écureuil", "abeille", "Effraie", None, "", "Zèbre"]
    codes = ["NA", " ", "na", None, "NA", "NA", ""]
    df = make_df(
        spark, "id bigint, name string, code string", zip(range(7), names, codes)
    )
    level_columns = {"name": "name_level", "code": "code_level"}
    dictionaries = build_dictionaries(df, list(level_columns))
    encoded = encode(df, dictionaries, level_columns)
    assert_rows(
        encoded, zip(range(7), [4, 2, 1, 3, None, None, 4], [3, 1, 2, None, 3, 3, None])
    )
    expected = [
        (n, name or None, code or None) for n, name, code in zip(range(7), names, codes)
    ]
    assert_rows(decode(encoded, dictionaries, level_columns), expected)


def test_validity_periods_span_segment_boundaries(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": 24})
    rng = Random(11)

    def make_random_run():
        return [rng.choice(["a", "b", None])] * rng.choice([1, 2, 40])

    states = {
        key: [code for _ in range(num_runs) for code in make_random_run()]
        for key, num_runs in {"hot": 40, "warm": 6, "cold": 1}.items()
    }
    events = [
        (key, time, code) for key in states for time, code in enumerate(states[key])
    ]
    expected = []
    for key in states:
        starts = [
            next(run)
            for _, run in groupby(enumerate(states[key]), lambda event: event[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        periods = [(time, code, end) for (time, code), end in zip(starts, ends) if code]
        expected += [
            (key, time, code, n, end) for n, (time, code, end) in enumerate(periods, 1)
        ]

    df = make_df(spark, "key string, time bigint, code string", events)
    assert_rows(build_validity_periods(df, ["key"], "time", col("code")), expected)
