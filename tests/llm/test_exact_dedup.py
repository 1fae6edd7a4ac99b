"""Tests for exact deduplication and its Bloom filter."""

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from taxaledger.llm import bloom, exact_dedup
from taxaledger.llm.arrays import mix64
from taxaledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    flag_duplicate_candidates,
)
from tests.compare import assert_rows
from tests.conditions import metered
from tests.llm.corpora import documents

LONG_TEXT = "word " * 500_000
ROWS = [
    (1, "Same"),
    (2, "sAME"),
    (2, "sAME"),
    (3, "same "),
    (4, None),
    (5, ""),
    (6, "É"),
    (7, "é"),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
    (None, "same"),
    (None, "alone"),
]


def hashes(values):
    return mix64(np.array(values, np.uint64))


def make_documents_df(spark, num_rows, text_expr):
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id AS doc_id", f"string({text_expr}) AS text"
    )


@pytest.mark.parametrize("rows_per_filter", [100, 5])
def test_keeps_max_id_per_duplicate_group(spark, as_if_large, rows_per_filter):
    result_df = find_exact_duplicates(documents(spark, ROWS), rows_per_filter)
    expected = [
        (1, 2, 4, False, "same"),
        (2, 2, 4, True, "same"),
        (2, 2, 4, True, "same"),
        (3, 3, 1, True, "same "),
        (4, 5, 2, False, ""),
        (5, 5, 2, True, ""),
        (6, 6, 1, True, "É"),
        (7, 7, 1, True, "é"),
        (8, 8, 1, True, LONG_TEXT + "a"),
        (9, 9, 1, True, LONG_TEXT + "b"),
        (None, 2, 4, False, "same"),
        (None, None, 1, True, "alone"),
    ]
    assert_rows(
        result_df,
        [(*row, hashlib.sha256(t.encode()).hexdigest()) for *row, t in expected],
    )


def test_drop_duplicates_preserves_all_columns(spark):
    df = documents(spark, [(1, "a"), (2, "A"), (3, "b")])
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "digest"), [(2, "extra"), (3, "extra")]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_flags_all_duplicates_with_few_false_positives(spark):
    rows = [(doc_id, str(min(doc_id, 2_000))) for doc_id in range(3_000)]
    candidates = (
        flag_duplicate_candidates(documents(spark, rows), 10**6)
        .filter("suspect")
        .collect()
    )
    assert set(range(2_000, 3_000)) <= {row.doc_id for row in candidates}
    assert len(candidates) < 1_020


def test_matches_reference_grouping_with_many_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BITS", 5)
    rng, ids_by_text = Random(9), defaultdict(list)
    rows = [
        (n, "Hot" if n % 3 == 0 else f"Text {rng.randrange(900)}") for n in range(1_000)
    ]
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    result_df = find_exact_duplicates(
        documents(spark, rows).repartition(3), rows_per_filter=90
    )
    expected = [(n, max(ids_by_text[text]), len(ids_by_text[text])) for n, text in rows]
    assert_rows(result_df.select("doc_id", "keep_id", "group_size"), expected)


def test_job_count_is_independent_of_shard_count_and_no_tables_leak(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    tables_before = spark.catalog.listTables()
    job_counts = []
    for rows_per_filter in (250, 10):
        with metered(spark) as metrics:
            flag_duplicate_candidates(
                make_documents_df(spark, 500, "id"), rows_per_filter
            )
        job_counts.append(metrics["jobs"])
    assert job_counts[0] == job_counts[1] > 0
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(("text", "bytes_per_row"), [("id", 9), ("'copy'", 1)])
def test_flagging_shuffles_no_digests_and_few_duplicates(spark, text, bytes_per_row):
    with metered(spark) as metrics:
        flag_duplicate_candidates(make_documents_df(spark, 40_000, text), 10_000)
    assert 0 < metrics["shuffled"] < 40_000 * bytes_per_row


def test_bloom_filter_detects_duplicates_within_and_across_batches():
    bloom_filter = bloom.create_empty_filter(1_000)
    for batch in ([1, 1, 2, 3, 4], [2], [], [3, 5]):
        bloom.add(bloom_filter, hashes(batch))
    assert (
        bloom.may_be_duplicate(bloom_filter, hashes(range(1, 7))).tolist()
        == [True] * 3 + [False] * 3
    )
