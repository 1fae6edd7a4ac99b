"""Tests for the toxicity and quality classifiers on held-out data and edge cases."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rpad

from taxaledger.llm import quality, toxicity
from taxaledger.llm.arrays import GOLDEN_GAMMA
from taxaledger.llm.factorisation import FactorisationMachine, SparseRows
from taxaledger.llm.labelled import bounded_sample, in_fold, with_labels
from taxaledger.llm.quality import QualityModel
from taxaledger.llm.toxicity import NgramFeatures, ToxicityModel
from taxaledger.llm.words import hash_strings
from tests.compare import assert_rows, to_tuples
from tests.llm.corpora import documents, random_words, with_colliding_columns
from tests.tables import make_df

# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["grobnik", "zwölpf", "quaxby"]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "é"),
    (3, "é"),
    (None, "a b"),
    (4, " ".join(random_words(0, 200_000))),
]


def clean(seed):
    return " ".join(random_words(seed, 20 + seed % 80))


def abusive(seed):
    words = clean(seed).split()
    rng = random.Random(seed)
    for _ in range(1 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def junk(seed):
    """Generate synthetic low-quality text."""
    words = clean(seed).split()
    return [" ".join(words[:3] * 20), " | ".join(words), "!! ".join(words).upper()][
        seed % 3
    ]


def examples(spark, negative, positive):
    rows = [
        (n, positive(n) if n % 4 == 0 else negative(n), int(n % 4 == 0))
        for n in range(400)
    ]
    rows += [
        (400, None, 0),
        (401, "", 0),
        (402, "unmarked", None),
        (None, negative(1), 0),
    ]
    return with_colliding_columns(
        make_df(spark, "doc_id bigint, text string, label int", rows)
    )


@pytest.mark.parametrize(
    ("model", "negative", "positive"),
    [(ToxicityModel, clean, abusive), (QualityModel, junk, clean)],
)
def test_held_out_accuracy_and_edge_case_rows(spark, model, negative, positive):
    fitted = model.fit(examples(spark, negative, positive))
    held_out_rows = [
        (n, positive(n) if n % 2 else negative(n)) for n in range(1_000, 1_200)
    ]
    scores = to_tuples(fitted.score(documents(spark, held_out_rows)))
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scores) >= 196

    edge_scores = to_tuples(fitted.score(documents(spark, EDGE_CASE_ROWS)))
    assert (
        len(edge_scores) == len(EDGE_CASE_ROWS)
        and len(set(edge_scores)) == len(EDGE_CASE_ROWS) - 1
    )
    assert all(0 <= score <= 1 for _, score in edge_scores)
    assert dict(edge_scores)[1] == dict(edge_scores)[2]
    assert fitted.score(documents(spark, [])).count() == 0


def test_drops_long_document_with_toxic_suffix(spark):
    model = ToxicityModel.fit(examples(spark, clean, abusive))
    clean_text = " ".join(random_words(7, 50_000))
    df = documents(
        spark, [(1, clean_text), (2, clean_text + " GROBNIK quaxby" * 600), (3, None)]
    )
    filtered_df = model.drop_toxic(df)
    assert filtered_df.columns == df.columns
    assert_rows(filtered_df.select("doc_id"), [(1,), (3,)])


def test_regression_weights_are_independent_of_block_size(spark, monkeypatch):
    train_df = examples(spark, clean, abusive)
    single_block_model = ToxicityModel.fit(train_df)
    monkeypatch.setattr(toxicity, "_BLOCK_ROWS", 7)
    assert ToxicityModel.fit(train_df).weights == pytest.approx(
        single_block_model.weights, abs=1e-6
    )


@pytest.mark.parametrize("condition", ["false", "label = 0"])
@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
def test_fits_without_positive_examples(spark, model, condition):
    fitted = model.fit(examples(spark, clean, abusive).filter(condition))
    scores = to_tuples(fitted.score(documents(spark, [(1, clean(1)), (2, None)])))
    assert [0 <= score <= 0.5 for _, score in scores] == [True, True]


def test_features_are_scaled_by_log_count_ratio(spark):
    rows = [(0, 1, 99), (2, 99, 1), (3, 50, 50)]
    counts_df = make_df(spark, "hash bigint, clean double, toxic double", rows)
    features = NgramFeatures.from_counts(counts_df, [3])
    assert features.numbers[:4].tolist() == [0, -1, 1, -1]
    assert features.ratios == pytest.approx([np.log(99.5 / 1.5), np.log(1.5 / 99.5)])


def reference_ngrams(text, widths=range(3, 8)):
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for width, char in enumerate(padded[start : start + 7], 1):
            ngram_hash = (ngram_hash + max(ord(char), 32)) * int(GOLDEN_GAMMA) % 2**64
            counts[ngram_hash >> 42] += width in widths
    return +counts


def test_toxicity_scores_match_python_reference(spark):
    rows = [(n, abusive(n) if n % 2 else clean(n), n % 2) for n in range(80)]
    rows += [rows[1], (80, rows[1][1], 0)]
    model = ToxicityModel.fit(
        make_df(spark, "doc_id bigint, text string, label int", rows)
    )
    counts_by_label = Counter(), Counter()
    for (_, text, label), width in product(rows, range(3, 8)):
        counts = reference_ngrams(text, [width])
        counts_by_label[label].update(
            {h: round(4 * math.sqrt(n)) / 4 for h, n in counts.items()}
        )
    totals = [counts.total() + 1 for counts in counts_by_label]

    def g_statistic(h):
        rate = (counts_by_label[0][h] + counts_by_label[1][h]) / sum(totals)
        return sum(
            2 * c[h] * math.log(c[h] / rate / t)
            for c, t in zip(counts_by_label, totals)
            if c[h]
        )

    def log_count_ratio(h):
        rates = [c[h] / t + 0.5 / min(totals) for c, t in zip(counts_by_label, totals)]
        return math.log(rates[1] / rates[0])

    selected = model.features.hashes
    ranked = sorted(map(g_statistic, counts_by_label[0] | counts_by_label[1]))
    num_features = max(sum(value >= 24 for value in ranked), 200)
    assert sorted(map(g_statistic, selected)) == pytest.approx(ranked[-num_features:])
    *weights, bias = model.weights
    texts = [abusive(501), clean(502), "", "GROBNIK\té"]
    expected = []
    for text in texts:
        counts = reference_ngrams(text)
        values = (
            math.sqrt(counts[h] / (len(text) + 200)) * log_count_ratio(h)
            for h in selected
        )
        margin = bias + sum(w * value for w, value in zip(weights, values, strict=True))
        expected.append(1 / (1 + math.exp(-margin)))
    scores = sorted(to_tuples(model.score(documents(spark, enumerate(texts)))))
    assert [score for _, score in scores] == pytest.approx(expected)


def reference_quality_features(text):
    data, lines = text.encode(), text.split("\n")
    words = [word.decode() for word in data.lower().split()]
    num_bytes = max(len(data), 1)
    num_words = max(len(words), 1)

    def distinct_ngram_ratio(width):
        starts = range(max(len(words) - width + 1, bool(words)))
        return len({tuple(words[i : i + width]) for i in starts}) / max(
            num_words - width + 1, 1
        )

    statistics = [
        *(
            math.sqrt(sum(b in chars for b in data) / num_bytes)
            for chars in quality._CHARACTER_CLASSES
        ),
        math.log1p(len(words)) / 12,
        sum(map(len, words)) / num_words / 16,
        sum(len(word) <= 3 for word in words) / num_words,
        *map(distinct_ngram_ratio, (1, 2, 5)),
        1 - len(set(lines)) / len(lines),
    ]
    buckets = Counter(
        int(h) % 2**18 for h in hash_strings(pa.array(words, pa.string()))
    )
    features = {
        bucket: math.sqrt(count / num_words) / 4 for bucket, count in buckets.items()
    }
    for index, statistic in enumerate(statistics):
        for knot in range(12):
            knot_weight = max(1 - abs(11 * min(statistic, 1) - knot), 0)
            features[2**18 + 2**14 + 12 * index + knot] = knot_weight
    return {index: value for index, value in features.items() if value}


def test_quality_scores_match_pairwise_reference(spark):
    train_df = examples(spark, junk, clean)
    model = QualityModel.fit(train_df)
    model_with_duplicates = QualityModel.fit(train_df.union(train_df))
    assert (model.machine.table == model_with_duplicates.machine.table).all()
    texts, expected = [clean(901), junk(902), junk(903), "", "Één 2\nÉén 2\n#!"], []
    for text in texts:
        features = reference_quality_features(text).items()
        terms = [
            model.machine.table[:, index].astype(float) * value
            for index, value in features
        ]
        interactions = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        expected.append(
            1
            / (
                1
                + math.exp(
                    -model.machine.bias - sum(t[0] for t in terms) - interactions
                )
            )
        )
    scores = sorted(to_tuples(model.score(documents(spark, enumerate(texts)))))
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-3)


def test_quality_model_learns_word_metadata_interaction(spark):
    rows = [
        (
            n,
            f"{'xy'[n % 2]} " * 9 + str(n),
            [None, "forum"][n // 2 % 2],
            n,
            n % 2 ^ n // 2 % 2,
        )
        for n in range(800)
    ]
    df = make_df(
        spark, "doc_id bigint, text string, site string, links bigint, label int", rows
    )
    model = QualityModel.fit(df.filter("doc_id < 600"), metadata=["site", "links"])
    scores = to_tuples(model.score(df.filter("doc_id >= 600")))
    assert all((score >= 0.5) == rows[doc_id][-1] for doc_id, score in scores)


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 6))
    rows = SparseRows(
        np.array([0, 2, 3, 5, 2]), rng.normal(size=5), np.array([0, 4, 4, 5])
    )
    expected = []
    for start, end in zip(rows.offsets, rows.offsets[1:]):
        terms = (weights[:, rows.numbers] * rows.values).T[start:end]
        interactions = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        expected.append(1 + terms[:, 0].sum() + interactions)
    assert FactorisationMachine(weights, 1.0).margins(rows) == pytest.approx(expected)

    errors = rng.normal(size=3)
    perturbation = 1e-7 * rng.normal(size=weights.shape)
    active_features, gradient = FactorisationMachine(weights).gradient(rows, errors)
    delta = errors @ (
        FactorisationMachine(weights + perturbation, 1.0).margins(rows) - expected
    )
    assert delta == pytest.approx(
        (gradient * perturbation[:, active_features]).sum(), rel=1e-4
    )


def test_joins_labels_and_assigns_folds(spark):
    label_rows = [(1, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (99, 1)]
    labels_df = with_colliding_columns(
        make_df(spark, "doc_id bigint, toxic int", label_rows)
    )
    df = documents(spark, [(n, "a") for n in (1, 2, 3, 4, 5, None)])
    assert_rows(
        with_labels(df, labels_df, "toxic").select("doc_id", "label"), [(1, 0), (2, 1)]
    )
    expected_folds = [(n, zlib.crc32(str(n).encode()) % 2 == 1) for n in range(1, 6)]
    assert_rows(df.select("doc_id", in_fold(2, 1)), [*expected_folds, (None, False)])


def test_sample_is_bounded_and_preserves_minority_class(spark):
    df = spark.range(5_000).select(
        rpad(col("id").cast("string"), 800, "x").alias("text"),
        (col("id") < 20).cast("int").alias("label"),
    )
    stats_df = (
        bounded_sample(df, 400_000).groupBy("label").agg(F.count("*"), F.sum("weight"))
    )
    (_, majority_count, majority_weight), minority_stats = sorted(to_tuples(stats_df))
    assert minority_stats == (1, 20, 20.0)
    assert 150 < majority_count < 250 and majority_weight == pytest.approx(
        4_980, rel=0.25
    )
