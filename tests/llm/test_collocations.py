"""Tests for collocation mining against brute-force phrase counts. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from taxaledger.llm import collocations, queries, specs
from taxaledger.llm.collocations import MiningConfig, mine_collocations
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.llm.corpora import with_colliding_columns
from tests.tables import make_df

PHRASES = [
    "red deer",
    "Of The marsh",
    "sea holly of the north",
    "ho ho ho",
    "é œuf",
    "a\xa0b c",
]


def texts(spark, rows):
    return with_colliding_columns(
        make_df(spark, "lang string, text string", rows)
    ).repartition(3)


def random_text_with_phrases(seed, num_parts):
    rng = random.Random(seed)
    common_words = ["the", "of", "a", "b", "c"]
    separators = [*" " * 12, "\t", "  ", ". ", ",", "\r\n"]
    parts = rng.choices(
        [*common_words, *PHRASES], [30, 20, 9, 7, 5, *[1] * 6], k=num_parts
    )
    return "".join(part + rng.choice(separators) for part in parts)


def brute_force_collocations(rows, config):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, config.max_words + 1):
                shifted = (words[start:] for start in range(size))
                counts_by_lang["und" if lang is None else lang].update(zip(*shifted))
    for lang, counts in counts_by_lang.items():
        n = sum(count for words, count in counts.items() if len(words) == 1)
        frequent = {
            b" ".join(w): w
            for w in counts
            if len(w) > 1 and counts[w] >= config.min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram in frequent.values()
            for start, end in combinations(range(len(ngram) + 1), 2)
            if end - start < len(ngram) and counts[ngram] >= counts[ngram[start:end]]
        }
        scored = []
        for phrase, words in frequent.items():
            freq = counts[words]
            if words not in subsumed:
                splits = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    splits, key=lambda split: 1000 * freq * n // (split[0] * split[1])
                )
                scored.append(
                    (-(1000 * freq * n // (left * right)), -freq, phrase, left, right)
                )
        for rank, (score, freq, phrase, left, right) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            yield lang, rank, phrase.decode(), -freq, left, right, n, -score


def make_edge_case_rows():
    rows = [
        (["en", "fr", None, "und", ""][n % 5], random_text_with_phrases(n, 150))
        for n in range(40)
    ]
    rows += [
        ("en", None),
        ("en", ""),
        ("de", " .\n"),
        ("en", random_text_with_phrases(99, 30_000)),
        rows[0],
    ]
    return rows + [("long", f"{'x' * 5_000} y")] * 3


@pytest.mark.parametrize(
    "mining", [MiningConfig(10_000, 3), MiningConfig(4, 3, max_words=3)]
)
def test_matches_brute_force_on_edge_case_rows(spark, as_if_large, mining):
    expected = list(brute_force_collocations(make_edge_case_rows(), mining))
    assert {row[0] for row in expected} == {"en", "fr", "und", "", "long"}
    assert_rows(
        mine_collocations(texts(spark, make_edge_case_rows()), mining), expected
    )


def test_reference_sql_matches_brute_force(spark):
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            texts(spark, make_edge_case_rows()).select("lang", "text").toArrow(),
        )
        result = connection.sql(specs.COLLOCATIONS_TEMPLATE.format(top=40, min_count=3))
        assert_rows(
            result.to_arrow_table(),
            brute_force_collocations(make_edge_case_rows(), MiningConfig(40, 3)),
        )


def test_pruning_common_words_preserves_subsumption_and_tie_breaking(
    spark, monkeypatch
):
    expanded_phrases = []
    original_count_around = collocations._count_around

    def spy_count_around(phrases_df, *args):
        expanded_phrases.append(
            {phrase for (phrase,) in to_tuples(phrases_df.select("phrase"))}
        )
        return original_count_around(phrases_df, *args)

    monkeypatch.setattr(collocations, "_count_around", spy_count_around)
    # Three bigrams have scores that tie with each other's bounds. The highest-scoring bigram
    # only occurs after "the", so the longer phrase subsumes it.
    rows = [
        (
            "en",
            "u v. y z. w x. " * 4 + "the rare pair. " * 3 + "the of. of the the. " * 50,
        )
    ]
    config = MiningConfig(top=2, min_count=3, round_bytes=150)
    expected = list(brute_force_collocations(rows, config))
    assert [row[2] for row in expected] == ["u v", "w x"]
    assert_rows(mine_collocations(texts(spark, rows), config), expected)
    assert expanded_phrases[0] == {"rare", "pair"}
    assert not {"the", "of"} & set().union(*expanded_phrases)


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**14 + 1
    left = 10**15 - 11
    right = 10**14 + 3
    n = 10**17 - 3
    counts_df = make_df(
        spark, "a bigint, l bigint, r bigint, n bigint", [(freq, left, right, n)]
    )
    score_df = counts_df.select(collocations._score("a", "l", "r"))
    assert_rows(score_df, [(1000 * freq * n // (left * right),)])


def test_returns_empty_result_without_frequent_phrases(spark):
    for rows in ([], [("en", "too rare")], [("en", "alone. " * 200)]):
        result_df = mine_collocations(texts(spark, rows))
        assert result_df.columns == [
            "lang",
            "rank",
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        ]
        assert result_df.count() == 0


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.collocations(spark, data_dir), data_dir, specs.COLLOCATIONS_SQL
    )
