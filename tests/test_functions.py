"""Tests for column expressions, especially on nulls, empty strings and 'NA'."""

import re
import sys
import unicodedata
from datetime import UTC, date, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, length

from taxaledger.functions.logic import (
    all_matches,
    first_failure,
    first_match,
    if_else,
    not_in,
)
from taxaledger.functions.numbers import (
    parse_double,
    parse_unsigned_integer,
    parse_whole_number,
)
from taxaledger.functions.statuses import category, severity, issue_week_start
from taxaledger.functions.taxa import field_group
from taxaledger.functions.text import (
    blank_to_null,
    fold_name,
    french_sort_keys,
    is_present,
    labelled,
    normalise_name,
)
from tests.compare import to_tuples
from tests.tables import make_df


def evaluate(spark, expression, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in to_tuples(df.select(expression.alias("value")))]


def test_only_empty_string_is_blank(spark):
    texts = ["", " ", "NA", None]
    assert evaluate(spark, blank_to_null("text"), texts) == [None, " ", "NA", None]
    assert evaluate(spark, is_present("text"), texts) == [False, True, True, False]


def test_labelled_formats_null_as_na(spark):
    assert evaluate(spark, labelled("text", "text"), [None, ""]) == ["NA : NA", " : "]


def test_not_in_returns_true_for_null(spark):
    actual = evaluate(spark, not_in("text", ["Aves"]), ["Aves", "Insecta", "", None])
    assert actual == [False, True, True, True]


def test_conditional_expressions_handle_null_conditions(spark):
    texts, text = ["ab", "b", None], col("text")
    rules = {"long": length(text) > 1, "has_b": text.contains("b")}
    assert evaluate(spark, if_else(rules["long"], 1, 0), texts) == [1, 0, None]
    assert evaluate(spark, first_match(rules, "other"), texts) == [
        "long",
        "has_b",
        "other",
    ]
    assert evaluate(spark, first_failure(rules), texts) == [None, "long", "long"]
    assert evaluate(spark, all_matches(rules), texts) == [
        ("long", "has_b"),
        ("has_b",),
        (),
    ]


def test_normalise_name_preserves_accents(spark):
    texts = [" Écureuil\t\N{NO-BREAK SPACE} ROUX ", "\t", None]
    assert evaluate(spark, normalise_name("text"), texts) == ["écureuil roux", "", None]


def test_fold_name_matches_unicode_decomposition(spark):
    assigned_chars = (
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] != "C"
    )
    text = "".join(assigned_chars)
    expected = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", text).lower())
    assert evaluate(spark, fold_name("text"), [text]) == [expected]


def test_french_collation_order(spark):
    expected = ["a b", "ab", "abeille", "é", "é", "Écureuil", "Effraie", "Zèbre", None]
    df = make_df(spark, "text string", [(text,) for text in reversed(expected)])
    assert [
        text for (text,) in to_tuples(df.orderBy(*french_sort_keys("text")))
    ] == expected


def test_parse_unsigned_integer(spark):
    texts = [
        "007",
        "2147483647",
        "2147483648",
        "-1",
        "+1",
        "1.0",
        " 1",
        "1\n",
        "١",
        "",
        None,
    ]
    assert (
        evaluate(spark, parse_unsigned_integer("text", "int"), texts)
        == [7, 2**31 - 1] + [None] * 9
    )


def test_parse_double(spark):
    valid = {
        " 129746.5 ": 129746.5,
        "-3": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1e+05": 100_000.0,
    }
    invalid = ["1,5", "12?", "1d", "NaN", "Infinity", "1e999", ".", "", None]
    actual = evaluate(spark, parse_double("text"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_whole_number_is_exact(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = Random(3)
    parts = [
        ["", " ", "+", "-"],
        [
            "",
            "0",
            "12",
            "1200",
            "9007199254740993",
            "9223372036854775807",
            "9223372036854775808",
        ],
        ["", ".", ".0", ".5", ".250", ".0000000000000000000000001"],
        ["", "", "e0", "e+05", "E-2", "e-3", "e19", "e25", "e", " ", "x"],
    ]
    texts = ["".join(map(rng.choice, parts)) for _ in range(1500)]

    def parse_exact(text):
        try:
            value = Fraction(text)
        except ValueError:
            return None
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    edge_cases = {
        "0e99999999999": 0,
        "1e99999999999": None,
        "1e2147483647": None,
        "NaN": None,
    }
    actual = evaluate(spark, parse_whole_number("text"), [*texts, *edge_cases, None])
    assert actual == [*map(parse_exact, texts), *edge_cases.values(), None]


def test_maps_between_threat_category_and_severity(spark):
    codes = ["LC", "CR", "DD", "cr", "LC,NT", "", None]
    assert evaluate(spark, severity("text"), codes) == [1, 5] + [None] * 5
    assert (
        evaluate(spark, category(severity("text")), codes) == ["LC", "CR"] + [None] * 5
    )


def test_field_group_uses_first_matching_rule(spark):
    cases = {
        ("Mammalia", "Carnivora", "Reptiles", 8): "Mammifères",
        ("Mammalia", "Orthoptera", None, 3): "Orthoptères",
        ("Mammalia", "Chiroptera", None, 3): "Chiroptères",
        ("Mammalia", "Cetacea", None, 1): None,
        ("Mammalia", "", None, 3): None,
        ("", "Lepidoptera", "Reptiles", None): "Reptiles",
        (None, None, None, None): None,
    }
    df = make_df(
        spark, "classe string, ordre string, group2_inpn string, habitat int", cases
    )
    assert [group for (group,) in to_tuples(df.select(field_group()))] == list(
        cases.values()
    )


def test_weeks_start_on_monday_in_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    cases = {
        datetime(2025, 1, 5, 23, 59, 59, 999_999, UTC): date(2024, 12, 30),
        datetime(2025, 1, 6, tzinfo=UTC): date(2025, 1, 6),
        datetime(1969, 12, 28, 23, 59, 59, 5, UTC): date(1969, 12, 22),
    }
    df = make_df(spark, "issued_at timestamp", [(timestamp,) for timestamp in cases])
    assert [monday for (monday,) in to_tuples(df.select(issue_week_start()))] == list(
        cases.values()
    )
