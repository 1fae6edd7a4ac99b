"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from taxaledger.llm import near_dedup
from taxaledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from taxaledger.llm.shingles import ShingleComparator, SimilarityConfig, hashed_shingles
from taxaledger.llm.words import TokenisedTexts
from taxaledger.workspace import materialize, materialize_and_count
from tests.compare import assert_rows
from tests.llm.corpora import documents, random_words


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(rows, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def make_near_duplicate_chains():
    """Generate chains of lightly edited texts, so many pairs fall near the similarity threshold."""
    rng, texts = random.Random(5), []
    for seed, length in enumerate([6, 30, 60, 120, 160, 700]):
        variants = [random_words(seed, length)]
        for _ in range(35):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 25)):
                variant[rng.randrange(length)] = f"x{rng.randrange(3)}"
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_bytes", [2 << 20, 20_000])
def test_matches_brute_force(spark, as_if_large, block_bytes):
    rows = make_near_duplicate_chains()
    expected = brute_force_near_dedup(rows, 4)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 150
    assert_rows(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(4), block_bytes),
        expected,
    )


def test_handles_edge_case_rows(spark):
    long_doc_words = random_words(1, 200_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A b\tc\nd  e f g h"),
        (2, "A b\tc\nd  e f g h"),
        (3, "a b c d e f"),
        (4, "Two words"),
        (5, " two  words "),
        (6, "two\N{NO-BREAK SPACE}words"),
        (7, None),
        (8, ""),
        (9, " \n"),
        (10, " ".join(long_doc_words)),
        (11, " ".join(long_doc_words[20_000:])),
        (None, "a b c d e f g"),
    ]
    expected = [
        (1, 4, 1, True),
        (2, 5, 1, False),
        (2, 5, 1, False),
        (3, 3, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        *((doc_id, 0, doc_id, True) for doc_id in (7, 8, 9)),
        *brute_force_near_dedup(rows[10:12], 4),
        (None, 4, None, True),
    ]
    assert_rows(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(4)), expected
    )


def test_shared_passage_alone_produces_no_candidates(spark, monkeypatch):
    materialized_dfs = {}

    def materialize_spy(df, label):
        materialized_dfs[label] = materialize(df, label)
        return materialized_dfs[label]

    monkeypatch.setattr(near_dedup, "materialize", materialize_spy)
    texts = [
        " ".join(random_words(0, 60) + random_words(seed, 140))
        for seed in range(1, 300)
    ]
    docs_df = documents(spark, enumerate([*texts, texts[7] + " more"]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(doc_id,) for doc_id in range(299)])
    assert_rows(materialized_dfs["candidates"].select("doc_id"), [(7,), (299,)])


def test_shared_template_alone_produces_no_comparison_tiles(spark, monkeypatch):
    row_counts = {}

    def materialize_and_count_spy(df, label):
        materialized_df, row_counts[label] = materialize_and_count(df, label)
        return materialized_df, row_counts[label]

    monkeypatch.setattr(near_dedup, "materialize_and_count", materialize_and_count_spy)
    texts = [
        " ".join(random_words(0, 250) + random_words(seed, 50))
        for seed in range(1, 600)
    ]
    rows = list(enumerate([*texts, *(f"{text} more" for text in texts[:9])]))
    result_df = find_near_duplicates(documents(spark, rows), block_bytes=200_000)
    assert_rows(
        result_df.select("doc_id", "component_id"), [(n, n % 599) for n, _ in rows]
    )
    assert row_counts["crowded"] > 500 and row_counts["tiles"] == 0


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_estimate_counts_shared_hashes_in_bottom_k_of_union():
    config = SimilarityConfig(1, sketch_size=64, miss_probability=1e-3)
    texts = pa.array(
        " ".join(map(str, range(start, start + 400))) for start in range(0, 300, 4)
    )
    shingles = hashed_shingles(TokenisedTexts.split(texts), 1)
    expected = [
        len(
            np.intersect1d(
                np.union1d(shingles[0], shingles[i])[:64],
                np.intersect1d(shingles[0], shingles[i]),
            )
        )
        >= config.min_shared
        for i in range(len(texts))
    ]
    assert any(expected) and not all(expected)
    passed = ShingleComparator(texts, config).passes_estimate(0, np.arange(len(texts)))
    assert passed.tolist() == expected
