"""Tests for fuzzy matching, checked against a brute-force pairwise comparison."""

from random import Random

import pytest

from taxaledger.operators import spelling
from taxaledger.workspace import materialize
from tests.compare import assert_rows
from tests.conditions import busiest_task
from tests.tables import make_df


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("crowded_bucket", [spelling.CROWDED_BUCKET, 4])
def test_finds_all_pairs_within_edit_distance_two(spark, monkeypatch, crowded_bucket):
    monkeypatch.setattr(spelling, "CROWDED_BUCKET", crowded_bucket)
    rng, alphabet = Random(2), "abé 🌿"
    names = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 26)] * 3 + [40]
    }
    names |= {f"genus species var. {n * 7919 % 1000}" for n in range(20)}

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    queries = {add_typos(text) for text in sorted(names) * 6}
    pairs = [
        (q, n, levenshtein(q, n))
        for q in queries
        for n in names
        if abs(len(q) - len(n)) <= 2
    ]
    matches_df = spelling.find_fuzzy_matches(
        make_df(spark, "sought string", [(text,) for text in [*queries, None]]),
        make_df(spark, "known string", [(text,) for text in [*names, *names, None]]),
    )
    assert_rows(matches_df, [pair for pair in pairs if pair[2] <= 2])


def test_buckets_are_not_broadcast_based_on_input_text_size(spark):
    rng = Random(4)
    names = [rng.randbytes(12).hex() for _ in range(1_500)]
    pairs = [(f"{name[:5]}x{name[6:]}", name, 1) for name in names[:200]]
    query_df = materialize(
        make_df(spark, "sought string", [pair[:1] for pair in pairs]), "sought"
    )
    reference_df = materialize(make_df(spark, "known string", zip(names)), "known")
    with busiest_task(spark) as peak_metrics:
        assert_rows(spelling.find_fuzzy_matches(query_df, reference_df), pairs)
    assert 0 < peak_metrics["collected"] < 100_000
