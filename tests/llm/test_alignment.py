"""Test cross-tokenizer alignment against whole-text encoding and brute-force token matching."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxaledger.llm import tokenizer_pair
from taxaledger.llm.alignment import (
    align_documents,
    count_links,
    score_alignments,
    summarise_alignments,
)
from taxaledger.llm.diagonals import find_overlapping_spans, matching_run_lengths
from taxaledger.llm.queries import (
    PIECE_TOKENIZER_FILE,
    tokenizer_alignment,
    tokenizer_path,
)
from taxaledger.llm.tokenizer_pair import TokenizerPair
from tests.compare import assert_rows
from tests.llm.corpora import documents, random_words

TEXT_FRAGMENTS = [*"ab1.'sé字😀▁ \n\t\r\x00\x1c\x85\xa0\u2003\u2029\u3000", "  "]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<0x41>"]


def paths():
    return tokenizer_path(), tokenizer_path(file=PIECE_TOKENIZER_FILE)


@cache
def local_pair():
    return TokenizerPair.load(*paths())


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(str(paths()[0]))
    b_tokenizer = SentencePieceProcessor(str(paths()[1]))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, b_tokenizer


def reference_tokens(text):
    """Encode the whole text with tokenizers A and B and return each token's (id, start, end)."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], []
    encodings = (a_encoding.ids, a_encoding.tokens), (b_ids, pieces)
    boundaries = [[0, *accumulate(map(len, tokens))] for _, tokens in encodings]
    return [
        list(zip(ids, offsets, offsets[1:]))
        for (ids, _), offsets in zip(encodings, boundaries)
    ]


def reference_links(a_tokens, b_tokens):
    starts, ends = (np.array([token[field] for token in b_tokens]) for field in (1, 2))
    return [
        (a_id, b_tokens[index][0])
        for a_id, start, end in a_tokens
        for index in np.flatnonzero((starts < end) & (start < ends))
    ]


def reference_groups(a_tokens, b_tokens):
    shared_ends = {end for *_, end in a_tokens} & {end for *_, end in b_tokens}
    serialized = (
        "".join(f"{n}{';' if end in shared_ends else ','}" for n, _, end in t)
        for t in (a_tokens, b_tokens)
    )
    return [
        "|".join(group) for group in zip(*(side.split(";")[:-1] for side in serialized))
    ]


def brute_force_alignment(rows):
    tokens = [reference_tokens(text) for _, text in rows]
    links = [reference_links(a_tokens, b_tokens) for a_tokens, b_tokens in tokens]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a_tokens, b_tokens), pairs in zip(rows, tokens, links):
        groups = reference_groups(a_tokens, b_tokens)
        num_best_links = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        sizes = map(len, (a_tokens, b_tokens, groups, pairs))
        yield doc_id, *sizes, num_best_links, sum(
            counts[pair] for pair in pairs
        ), digest


@pytest.mark.parametrize("agreement", [0, 0.5, 0.99, 1])
def test_overlapping_spans_match_binary_search(agreement):
    rng = np.random.default_rng(1)
    a_boundaries, independent_boundaries = rng.random((2, 20_000)) < 0.3
    b_boundaries = np.where(
        rng.random(20_000) < agreement,
        a_boundaries,
        independent_boundaries & ~a_boundaries,
    )
    a_ends, b_ends = (
        np.flatnonzero(np.append(mask, True)) + 1
        for mask in (a_boundaries, b_boundaries)
    )
    starts, stops = find_overlapping_spans(a_ends, b_ends)
    assert (
        starts.tolist() == np.searchsorted(b_ends, [0, *a_ends[:-1]], "right").tolist()
    )
    assert stops.tolist() == (np.searchsorted(b_ends, a_ends) + 1).tolist()


def test_matching_run_stops_at_first_mismatch_despite_later_matches():
    a_ends = np.arange(2, 4_000, 2)
    b_ends = np.append(1, a_ends)
    b_ends[1_501] += 1
    start_indices = np.array([1, 1, 1_500, 1_501])
    lengths = matching_run_lengths(
        a_ends, b_ends, start_indices, start_indices + 1, np.array([1_998, 7, 9, 498])
    )
    assert lengths.tolist() == [1_499, 7, 0, 498]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    for side, tokens in enumerate(local_pair().encode(pa.array(texts))):
        actual = [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])]
        assert actual == [
            [token[0] for token in reference_tokens(text)[side]] for text in texts
        ]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "CACHE_BYTES", 2_000)
    for seed in (1, 2, 1, 3):
        text = " ".join(random_words(seed, 200))
        actual = [
            tokens.ids.tolist() for tokens in local_pair().encode(pa.array([text]))
        ]
        assert actual == [
            [token[0] for token in side] for side in reference_tokens(text)
        ]


def test_spans_and_link_counts_for_known_example(spark):
    df = documents(spark, [(1, "the 42"), (2, "the")], 1)
    pair = TokenizerPair.load(*paths())
    aligned = align_documents(df, pair)
    a_ids = tuple(map(libraries()[0].token_to_id, ["Ġthe", "Ġ42"]))
    b_ids = tuple(map(libraries()[1].piece_to_id, ["▁the", "▁", "4", "2"]))
    assert_rows(
        aligned,
        [(1, a_ids, b_ids, (0, 1), (1, 4)), (2, a_ids[:1], b_ids[:1], (0,), (1,))],
    )
    expected_links = [
        (a_ids[0], b_ids[0], 2, True),
        *((a_ids[1], b_id, 1, True) for b_id in b_ids[1:]),
    ]
    assert_rows(count_links(summarise_alignments(df, pair)), expected_links)


@pytest.mark.parametrize("pairs_per_pass", [10**6, 4_000])
def test_edge_case_scores_match_brute_force(spark, as_if_large, pairs_per_pass):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=12))) for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, " "),
        (63, "a▁b"),
        (64, " ".join(random_words(1, 12_000))),
    ]
    rows += [
        (65, "x" * 20_000),
        *[(66, "Twice the same.")] * 2,
        *[(None, "No id, twice.")] * 2,
    ]
    scores = score_alignments(
        documents(spark, rows), TokenizerPair.load(*paths()), pairs_per_pass
    )
    assert_rows(scores, brute_force_alignment(rows))


def test_handles_empty_input_and_null_text(spark):
    pair = TokenizerPair.load(*paths())
    for rows in ([], [(1, None)]):
        df = documents(spark, rows)
        assert_rows(
            align_documents(df, pair), [(doc_id, *[()] * 4) for doc_id, _ in rows]
        )
        scores = score_alignments(df, pair)
        assert_rows(scores, [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows])


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    table = pq.read_table(
        data_root / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
    )
    rows = list(zip(*table.to_pydict().values()))
    assert_rows(
        tokenizer_alignment(spark, str(data_root / "sf0.001")),
        brute_force_alignment(rows),
    )
