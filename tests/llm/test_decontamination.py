"""Tests for benchmark decontamination against a dynamic-programming edit distance reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxaledger.llm import edit_matching
from taxaledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contaminated,
)
from taxaledger.llm.edit_matching import (
    PieceIndex,
    WordSpans,
    myers_distances,
    hash_normalised_words,
)
from tests.compare import assert_rows
from tests.llm.corpora import documents, with_colliding_columns
from tests.tables import make_df

# These benchmark questions, and the edited copies used below, are synthetic.
BENCHMARK_ITEM = "Which of these ten words names the tallest alpine flower?"
OTHER_BENCHMARK_ITEM = "Élan counts five green frogs"
BENCHMARK = [
    *[(1, BENCHMARK_ITEM)] * 2,
    (2, OTHER_BENCHMARK_ITEM),
    (3, None),
    (4, ""),
    (None, "too short"),
    (6, "? ! - ."),
]


def benchmark(spark, rows=BENCHMARK):
    return with_colliding_columns(make_df(spark, "item_id bigint, text string", rows))


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def stretches(rows):
    lengths = np.array([len(row) for row in rows])
    symbols = np.array([symbol for row in rows for symbol in row])
    return WordSpans(symbols, lengths.cumsum() - lengths, lengths)


SEQUENCE_PAIRS = st.tuples(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)


@settings(deadline=None)
@given(st.lists(SEQUENCE_PAIRS, min_size=1))
def test_myers_matches_reference_edit_distance(pairs):
    distances = myers_distances(*map(stretches, zip(*pairs)))
    assert distances.tolist() == [reference_edit_distance(*pair) for pair in pairs]


def test_matches_short_items_cjk_text_and_non_breaking_spaces():
    items = [
        "Who painted Blue Otters?",
        "下列哪一种花生长在最高的山上？",
        BENCHMARK_ITEM,
    ]
    texts = [
        "So, who painted blue otters? Nobody.",
        "Who painted red otters?",
        "问题一：下列哪一种草生长在最高的山上？答案如下。",
        BENCHMARK_ITEM.replace(" ", "\N{NO-BREAK SPACE}"),
    ]
    matches = PieceIndex.build(pa.array(items), 20).matches(pa.array(texts))
    assert matches == {(0, 0): 0, (2, 1): 1, (3, 2): 0}


def test_common_prefix_yields_no_candidates():
    items = [
        f"Which of the following is a{n} b{n} c{n} d{n} e{n}?" for n in range(10_000)
    ]
    index = PieceIndex.build(pa.array(items), 20)
    word_hashes, _ = hash_normalised_words(
        pa.array(["which of the following is it " * 99])
    )
    assert not list(index.hits(word_hashes))
    edited = "which of the following is a7 b7 other d7"
    assert index.matches(pa.array([edited])) == {(0, 7): 2}


@pytest.mark.parametrize("percent", [0, 20, 45])
def test_piece_index_matches_brute_force(percent, monkeypatch):
    monkeypatch.setattr(edit_matching, "_AT_ONCE", 999)
    rng = random.Random(percent)
    items = [rng.choices("abc", k=rng.randint(1, 14)) for _ in range(30)]
    texts = [rng.choices("abc", k=rng.randint(0, 50)) for _ in range(60)]
    index = PieceIndex.build(pa.array(map(" ".join, items)), percent)
    expected = {
        (text_index, item_index): distance
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (distance := reference_edit_distance(item, text))
        <= len(item) * percent // 100
    }
    assert expected
    assert index.matches(pa.array(map(" ".join, texts))) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 80])
def test_handles_edge_case_rows(spark, as_if_large, block_bytes):
    rows = [
        (1, f"Quiz: {BENCHMARK_ITEM.upper()} and élan, counts five\ngreen frogs."),
        (2, "which of these words names the smallest alpine flower"),
        (2, "which of these words names the smallest alpine flower"),
        (3, "which of those words names the smallest alpine flower"),
        (4, "filler " * 400_000 + BENCHMARK_ITEM),
        (5, "too short"),
        (6, None),
        (7, ""),
        (None, BENCHMARK_ITEM),
    ]
    inputs = (
        documents(spark, rows),
        benchmark(spark),
        MatchConfig(block_bytes=block_bytes),
    )
    clean = [(doc_id, False, (), None) for doc_id in (3, 6, 7)]
    contaminated = [
        (1, True, (1, 2), 0),
        (2, True, (1,), 2),
        (2, True, (1,), 2),
        (4, True, (1,), 0),
    ]
    contaminated.append((5, True, (None,), 0))
    assert_rows(
        flag_contaminated(*inputs), [*clean, *contaminated, (None, None, (), None)]
    )
    assert_rows(drop_contaminated(*inputs).select("doc_id"), [row[:1] for row in clean])


def test_drops_contaminated_documents_and_handles_empty_inputs(spark):
    df = documents(spark, [(1, BENCHMARK_ITEM), (2, "clean")])
    clean_df = drop_contaminated(df, benchmark(spark))
    assert clean_df.columns == df.columns
    assert_rows(clean_df.select("doc_id"), [(2,)])
    assert drop_contaminated(df, benchmark(spark, [])).count() == 2
    assert flag_contaminated(documents(spark, []), benchmark(spark)).count() == 0
