"""Tests for the helpers that run NumPy code inside Spark tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxaledger.llm.tasks import (
    split_batches,
    count_strings,
    most_frequent,
    reduce_arrays,
)
from taxaledger.llm.words import TokenisedTexts, hash_strings
from tests.compare import assert_rows
from tests.llm.corpora import documents, random_words
from tests.tables import make_df


def test_batch_size_is_bounded_without_splitting_long_rows():
    texts = ["a" * 3, "", "b" * 50, "c" * 3, "d" * 3]
    batches = split_batches(iter([pa.record_batch({"text": texts})]), max_bytes=8)
    assert [batch["text"].to_pylist() for batch in batches] == [texts[:3], texts[3:]]


def test_word_hashes_are_stable_across_batches():
    tokenised = TokenisedTexts.split(pa.array(["ignored", " Ab ba\t", ""])[1:])
    assert tokenised.lengths.tolist() == [2, 0]
    assert (
        tokenised.hashes().tolist()
        == TokenisedTexts.split(pa.array(["x ab", "ba"])).hashes()[1:].tolist()
    )
    words = pa.array({*random_words(1, 50_000), "\0", "\0\0"})
    assert len(np.unique(hash_strings(words))) == len(words)


def test_count_strings_aggregates_across_partitions(spark):
    texts = [random_words(seed, 200) for seed in range(9)]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    counts_df = count_strings(
        docs_df, lambda batch: pc.split_pattern(batch, " ").flatten()
    )
    assert_rows(counts_df, Counter(word for text in texts for word in text).items())


def test_most_frequent_never_exceeds_its_limit(spark):
    counts_df = make_df(spark, "word string, count bigint", zip("abcd", [9, 5, 5, 1]))
    assert [most_frequent(counts_df, limit).count() for limit in range(5)] == [
        0,
        1,
        1,
        3,
        4,
    ]


def test_multi_block_arrays_are_summed_across_partitions(spark):
    size = 50_000

    def build_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 30_000, minlength=size)
            for batch in batches
        )

    total = reduce_arrays(
        spark.range(100_000, numPartitions=7), build_histogram, np.zeros(size, np.int64)
    )
    assert total.tolist() == [4] * 10_000 + [3] * 20_000 + [0] * 20_000
