"""Tests for the GRU language model: numerical correctness, token counts and training."""

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from taxaledger.llm import gru, language_model
from taxaledger.llm.gru import END, NetworkLayout, GruNetwork
from taxaledger.llm.language_model import ModelConfig, score_documents
from taxaledger.llm.specs import UNIGRAM_SCORES_SQL
from tests.compare import to_tuples
from tests.llm.corpora import documents, random_words

COUNT_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]
SMALL_MODEL_SETTINGS = ModelConfig(
    network_words=20, listed_words=50, warm_up_tokens=2_000
)


@pytest.fixture
def network():
    layout = NetworkLayout(hidden=3, class_bounds=(0, 1, 4, 9))
    num_weights = len(layout.initial_weights(np.ones(9)))
    return GruNetwork(layout, np.random.default_rng(1).normal(0, 0.8, num_weights))


def test_gradient_matches_finite_differences(network):
    inputs, targets = np.random.default_rng(2).integers(0, 9, (2, 5, 4))
    state = network.blank_states(4)
    state[:-1] = 0.3

    def loss_at(weights):
        return GruNetwork(network.layout, weights).gradient(inputs, targets, state)[0]

    steps = 1e-6 * np.eye(len(network.flat))
    numerical_grad = [
        (loss_at(network.flat + h) - loss_at(network.flat - h)) / 2e-6 for h in steps
    ]
    assert network.gradient(inputs, targets, state)[1] == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_next_token_probabilities_sum_to_one(network):
    state = network.blank_states(1)
    prev_token = np.array([[5]])
    losses = [
        network.gradient(prev_token, np.array([[token]]), state)[0]
        for token in range(9)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    rng = np.random.default_rng(3)
    texts = [np.append(rng.integers(1, 9, length), END) for length in (40, 0, 7, 40, 1)]
    expected = [
        -network.gradient(
            np.roll(text, 1)[:, None], text[:, None], network.blank_states(1)
        )[0]
        for text in texts
    ]
    monkeypatch.setattr(gru, "_SCORED_TOGETHER", 6)
    offsets = np.cumsum([0, *map(len, texts)])
    assert network.log_likelihoods(np.concatenate(texts), offsets) == pytest.approx(
        expected
    )


def test_counts_match_reference_sql_on_edge_case_rows(spark, as_if_large):
    texts = [" ".join(random_words(seed, 60)) for seed in range(30)]
    texts += [
        None,
        "",
        " \t\n",
        "É é A a",
        "x" * 100,
        "x" * 100,
        " ".join(random_words(1, 30_000)),
    ]
    docs_df = documents(spark, enumerate(texts))
    is_held_out = col("doc_id") % 5 == 0
    scores = (
        score_documents(docs_df, is_held_out, SMALL_MODEL_SETTINGS)
        .orderBy("doc_id")
        .toArrow()
    )

    with duckdb.connect() as connection:
        connection.register(
            "documents", docs_df.withColumn("held_out", is_held_out).toArrow()
        )
        expected = connection.sql(UNIGRAM_SCORES_SQL).order("doc_id").fetchall()
    expected = [
        (*counts, pytest.approx(base_score)) for *counts, base_score in expected
    ]
    assert to_tuples(scores.select(COUNT_COLUMNS)) == expected
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())

    train_scores_df = score_documents(
        docs_df.filter(~is_held_out).coalesce(1), is_held_out, SMALL_MODEL_SETTINGS
    )
    train_scores = dict(to_tuples(train_scores_df.select("doc_id", "score")))
    assert train_scores == pytest.approx(
        {n: scores["score"][n].as_py() for n in train_scores}, rel=1e-5
    )


def reference_network_log_prob(layout, flat_weights, token_ids):
    """Compute the log10 probability of `token_ids` step by step with the standard GRU equations."""
    w = layout.matrices(flat_weights.astype(float))
    bounds = layout.class_bounds
    state, log_prob = np.zeros(layout.hidden), 0
    for prev_token, token in zip([END, *token_ids], token_ids):
        input_proj = np.split(w["input"] @ w["embedding"][prev_token], 3)
        hidden_proj = np.split(w["recurrent"] @ [*state, 1], 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = max(i for i, start in enumerate(bounds) if start <= token)
        word_weights = w["words"][bounds[class_id] : bounds[class_id + 1]]
        for weights, target in (
            (w["classes"], class_id),
            (word_weights, token - bounds[class_id]),
        ):
            exp_logits = np.exp(weights @ [*state, 1])
            log_prob += math.log10(exp_logits[target] / exp_logits.sum())
    return log_prob


def reference_word_shape(word):
    ending = (
        1 if word[-1] in ".!?" else 2 if word[-1] in ",;:" else 3 * (word[-1] < "A")
    )
    return (
        16 * word.isascii()
        + 4 * sum(len(word.encode()) >= n for n in (7, 10, 14))
        + ending
    )


def test_scores_match_reference_implementation(spark, monkeypatch):
    model_args = []
    original_apply = language_model._apply
    monkeypatch.setattr(
        language_model,
        "_apply",
        lambda *args: model_args.extend(args[1:]) or original_apply(*args),
    )
    words = [
        "the",
        "of",
        "end.",
        "café,",
        "x1",
        "quite-a-long-word",
        "rare",
        "rarer",
        "été",
    ]
    counts = Counter({word: 2 * (len(words) - rank) for rank, word in enumerate(words)})
    train_text = " ".join(random.Random(1).sample([*counts.elements()], 90))
    texts = [train_text, "The unseen été, of rare", ""]
    config = ModelConfig(network_words=3, listed_words=6)
    scores_df = score_documents(
        documents(spark, enumerate(texts)), col("doc_id") > 0, config
    )

    def reference_score(text):
        token_ids, within_shape_log_prob = [], 0
        for word in text.lower().split():
            same_shape_words = [
                other
                for other in words[3:]
                if reference_word_shape(other) == reference_word_shape(word)
            ]
            token_ids.append(
                33 + words.index(word)
                if word in words[:3]
                else 1 + reference_word_shape(word)
            )
            prob = (counts[word] + 1) / (
                1 + sum(counts[other] + 1 for other in same_shape_words)
            )
            within_shape_log_prob += 0 if word in words[:3] else math.log10(prob)
        return (
            reference_network_log_prob(*model_args, [*token_ids, END])
            + within_shape_log_prob
        )

    actual = [
        score for _, score in sorted(to_tuples(scores_df.select("doc_id", "score")))
    ]
    assert actual == pytest.approx(list(map(reference_score, texts)), rel=1e-4)


def test_learns_word_order_and_scores_duplicate_rows_equally(spark):
    rng = random.Random(1)
    cycle = "one two three four five six seven".split()
    rows = [(n, " ".join(cycle * rng.randint(2, 9))) for n in range(300)]
    ordered_text = " ".join(cycle * 4)
    shuffled_text = " ".join(rng.sample(cycle * 4, 28))
    rows += [
        (-1, ordered_text),
        (-1, ordered_text),
        (None, ordered_text),
        (-2, shuffled_text),
    ]
    scores = (
        score_documents(documents(spark, rows), col("doc_id") < 0).toArrow().to_pylist()
    )
    ordered_rows = [row for row in scores if row["doc_id"] in (-1, None)]
    [shuffled_row] = [row for row in scores if row["doc_id"] == -2]
    assert [row["score"] for row in ordered_rows] == pytest.approx(
        [ordered_rows[0]["score"]] * 3, rel=1e-4
    )
    assert ordered_rows[0]["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert (
        shuffled_row["score"]
        < ordered_rows[0]["base_score"]
        < 3 * ordered_rows[0]["score"]
    )


def test_handles_empty_training_set(spark):
    [row] = score_documents(
        documents(spark, [(1, "a b")]), lit(True), SMALL_MODEL_SETTINGS
    ).collect()
    assert [row[name] for name in COUNT_COLUMNS] == [1, True, 3, 0, 0, 0.0]
    assert row.score < 0
    assert (
        score_documents(documents(spark, []), lit(False), SMALL_MODEL_SETTINGS).count()
        == 0
    )
