"""Tests for language identification against a reference implementation, on synthetic languages."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr, size, when

from taxaledger.llm import language_id, mixtures, queries
from taxaledger.llm.arrays import GOLDEN_GAMMA
from taxaledger.llm.labelled import in_fold
from taxaledger.llm.language_id import HASH_BITS, SMOOTHING, WIDTHS, LanguageIdentifier
from taxaledger.llm.mixtures import WordLikelihoods, estimate_shares
from tests.compare import assert_rows, to_tuples
from tests.llm.corpora import documents, with_colliding_columns
from tests.tables import make_df

SYLLABLES = {
    "ka": "ka ki ku ta ti na ni ma".split(),
    "lo": "lo le ré ro mé mo na ta".split(),
    "sh": "sch ung ber ein ach ti ro".split(),
    "жа": "жа ши до ру ма".split(),
}


def random_text(lang, seed, num_words):
    rng = random.Random(seed)
    words = ("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words))
    return " ".join(
        rng.choice(["{}", "{}", "{},", "{}-1-ta"]).format(word) for word in words
    )


EXAMPLES = [(lang, random_text(lang, n, 42)) for lang in SYLLABLES for n in range(9)]
EXAMPLES += [
    EXAMPLES[0],
    ("ka", None),
    ("ka", ""),
    (None, "unlabelled"),
    ("digits", "1 2 3"),
]


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_colliding_columns(
        make_df(spark, "lang string, text string", EXAMPLES)
    ).repartition(3)
    return LanguageIdentifier.fit(train_df)


def reference_words(text):
    normalized = (
        "".join(c if c.isalpha() else " " for c in word)
        for word in text.lower().split()
    )
    return [" ".join(word.split()) for word in normalized if word.strip()]


def reference_hashes(word):
    for width in WIDTHS:
        for start in range(len(word) + 3 - width):
            state = 0
            for character in f" {word} "[start : start + width]:
                state = (state + ord(character)) * int(GOLDEN_GAMMA) % 2**64
            yield state >> 64 - HASH_BITS


def reference_language_shares(text, penalty, penalty_per_word):
    """Train on EXAMPLES, select languages greedily, and return each one's share of the letters."""
    counts = defaultdict(Counter)
    for lang, example in EXAMPLES:
        for word in reference_words(example or "") if lang else []:
            counts[lang].update(reference_hashes(word))

    def compute_likelihoods(word):
        log_probs = {
            lang: sum(
                math.log(
                    (1 - SMOOTHING) * ngram_counts[h] / ngram_counts.total()
                    + SMOOTHING / 2**HASH_BITS
                )
                for h in reference_hashes(word)
            )
            for lang, ngram_counts in counts.items()
        }
        log_ratios = {
            lang: (log_p - max(log_probs.values())) / len(WIDTHS)
            for lang, log_p in log_probs.items()
        }
        return {
            lang: math.exp(max(r, -language_id.MAX_LOG_RATIO))
            for lang, r in log_ratios.items()
        }

    words = reference_words(text)
    likelihoods = [compute_likelihoods(word) for word in words]

    def run_em_step(shares, weights):
        marginals = [
            sum(shares[lang] * row[lang] for lang in shares) for row in likelihoods
        ]
        rows = list(zip(likelihoods, marginals, weights))
        sums = {
            lang: sum(w * shares[lang] * p[lang] / m for p, m, w in rows)
            for lang in shares
        }
        return sum(map(math.log, marginals)), {
            lang: s / sum(weights) for lang, s in sums.items()
        }

    def fit_mixture(languages):
        shares = dict.fromkeys(languages, 1 / len(languages))
        for _ in range(60):
            log_likelihood, shares = run_em_step(shares, [1] * len(words))
        return log_likelihood, shares

    log_likelihood, shares = -math.inf, {}
    while len(shares) < len(counts):
        candidates = (
            fit_mixture([*shares, lang]) for lang in counts if lang not in shares
        )
        best_log_likelihood, best_shares = max(
            candidates, key=lambda candidate: candidate[0]
        )
        if best_log_likelihood - log_likelihood <= penalty + penalty_per_word * len(
            words
        ):
            break
        log_likelihood, shares = best_log_likelihood, best_shares
    return run_em_step(shares, [len(word.replace(" ", "")) for word in words])[1]


def test_mixtures_match_reference_implementation(spark, model):
    cases = [
        {"ka": 50},
        {"lo": 70, "sh": 30},
        {"жа": 60, "ka": 25, "lo": 15},
        {"sh": 40, "ka": 30, "lo": 20, "жа": 10},
        {"lo": 200, "ka": 1},
    ]
    texts = [
        " ".join(random_text(lang, 77, n) for lang, n in word_counts.items())
        for word_counts in cases
    ]
    predictions_df = model.identify(
        documents(spark, enumerate(map(str.upper, texts)))
    ).orderBy("doc_id")
    for row, text, word_counts in zip(
        predictions_df.collect(), texts, cases, strict=True
    ):
        expected = reference_language_shares(
            text, model.penalty, model.penalty_per_word
        )
        assert dict(row.languages) == pytest.approx(expected, abs=1e-3)
        assert list(dict(row.languages)) == [
            lang for lang, count in word_counts.items() if count > 1
        ]
        assert (row.lang_pred, row.score) == pytest.approx(tuple(row.languages[0]))


def test_penalty_controls_number_of_detected_languages(model):
    text = pa.array([f"{random_text('lo', 1, 200)} {random_text('sh', 1, 2)}"])
    low_penalty_model = replace(model, penalty=1, penalty_per_word=0)
    assert [len(m.identify_batch(text)[2][0]) for m in (model, low_penalty_model)] == [
        1,
        2,
    ]


def test_estimated_shares_maximize_likelihood(monkeypatch):
    monkeypatch.setattr(mixtures, "TOLERANCE", 1e-6)
    rng = np.random.default_rng(0)
    likelihoods = rng.random((2, 90)) ** 4 + 1e-3
    counts = rng.integers(1, 5, 90)
    shares = estimate_shares(
        WordLikelihoods(likelihoods, counts, np.array([0, 30, 90])), np.ones((2, 2))
    )
    grid = np.linspace(0, 1, 2_001)[:, None]
    log_likelihoods = counts * np.log(
        grid * likelihoods[0] + (1 - grid) * likelihoods[1]
    )
    best_shares = [
        grid[part.sum(1).argmax(), 0]
        for part in np.split(log_likelihoods, [30], axis=1)
    ]
    assert shares[0] == pytest.approx(best_shares, abs=1e-3)


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    long_text = f"{random_text('ka', 1, 60_000)} {random_text('sh', 1, 140_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … 😀 ́"),
        *[(4, "Жаши!")] * 2,
        (None, "kaki"),
        (5, long_text),
    ]
    predictions_df = model.identify(documents(spark, [*rows, (6, "字")]))
    expected = [(n, "und", 0) for n in (1, 2, 3)] + [(4, "жа", 1)] * 2
    expected += [(None, "ka", 1), (5, "sh", 2)]
    summary_df = predictions_df.select("doc_id", "lang_pred", size("languages"))
    assert_rows(summary_df.filter("NOT doc_id <=> 6"), expected)
    for doc_id, lang, score in to_tuples(predictions_df.drop("languages")):
        assert 0 <= score <= 1 and (score == 0) == (lang == "und") == (
            doc_id in (1, 2, 3)
        )
    assert model.identify(documents(spark, [])).count() == 0


def test_fit_accepts_empty_input_and_rejects_too_many_languages(spark, monkeypatch):
    train_df = make_df(spark, "lang string, text string", EXAMPLES)
    empty_model = LanguageIdentifier.fit(train_df.limit(0))
    assert_rows(
        empty_model.identify(documents(spark, [(1, "kaki")])), [(1, "und", 0.0, ())]
    )
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3 languages"):
        LanguageIdentifier.fit(train_df)


def test_ties_resolve_to_first_language_in_sort_order(spark):
    tied_model = LanguageIdentifier.fit(
        make_df(spark, "lang string, text string", zip("ba", ["x y"] * 2))
    )
    predictions_df = tied_model.identify(documents(spark, [(1, "x")])).drop("languages")
    assert_rows(predictions_df, [(1, "a", 0.5)])


def test_held_out_accuracy_without_label_leakage(spark, data_root, tmp_path):
    sample_dir = str(data_root / "sf0.01")
    labelled_df = queries.read_corpus_table(spark, sample_dir, "documents")
    predictions_df = queries.language_identification(spark, sample_dir).drop(
        "languages"
    )
    held_out_df = predictions_df.filter("held_out").join(labelled_df, "doc_id")
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.95

    relabelled_df = labelled_df.withColumn(
        "lang", when(in_fold(4, 2), "xx").otherwise(col("lang"))
    )
    pq.write_table(relabelled_df.toArrow(), tmp_path / "documents.parquet")
    rerun_df = queries.language_identification(spark, str(tmp_path)).drop("languages")
    assert_rows(rerun_df, to_tuples(predictions_df))
