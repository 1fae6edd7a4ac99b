"""Tests for BPE parity with the tokenizers library and for the lexicon transducer."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taxaledger.llm.bpe import BpeCodec, encode_texts, memoise_merge
from taxaledger.llm.byte_pairs import Vocabulary
from taxaledger.llm.pretokens import split_words
from taxaledger.llm.queries import tokenizer_path
from taxaledger.llm.transducer import Transducer
from tests.compare import assert_rows
from tests.llm.corpora import documents, random_words

FRAGMENTS = [
    *" '\n\t\x1c\x85\xa0stmd1²é中😀.",
    "re",
    "ll",
    " the",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path()))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path())


def transduce_words(transducer, words):
    accepted, ids, offsets = transducer.translate(pa.array(words, pa.binary()))
    outputs = np.split(ids, offsets[1:-1])
    return {
        word: out.tolist()
        for word, out, is_known in zip(words, outputs, accepted)
        if is_known
    }


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encoding_matches_reference_tokenizer(library, vocabulary, texts):
    words = sorted([b" the", b"'s", b"aaa", b"re", b" ", "é".encode()])
    lexicon = Transducer.compile((word, vocabulary.merge(word)) for word in words)
    ids = encode_texts(pa.array(texts), vocabulary, lexicon)
    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert vocabulary.decode(ids) == texts


def test_merge_caches_recent_short_words_across_batches(library, vocabulary):
    merge_calls = []
    lexicon = Transducer.compile([])
    long_word = "z" * 33
    merge = memoise_merge(
        lambda word: merge_calls.append(word.decode()) or vocabulary.merge(word), 2
    )
    for text in [
        "alpha",
        "beta",
        "alpha",
        long_word,
        long_word,
        "gamma",
        "alpha",
        "beta",
    ]:
        ids = encode_texts(pa.array([text]), vocabulary, lexicon, merge)
        assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert merge_calls == ["alpha", "beta", long_word, long_word, "gamma", "beta"]


def test_pretokenization_matches_reference_across_unicode(library):
    codepoints = [*range(0xD800), *range(0xE000, 0x34000), 0xE0001, 0x10FFFF]
    texts = [
        "a".join(map(chr, codepoints[i : i + 500]))
        for i in range(0, len(codepoints), 500)
    ]
    texts.append("".join(map(chr, codepoints)))
    pre_tokenize = library.pre_tokenizer.pre_tokenize_str
    expected = [
        text[start:end] for text in texts for _, (start, end) in pre_tokenize(text)
    ]
    assert split_words(pa.array(texts))[0].to_pylist() == expected


WORDS = st.lists(st.sampled_from([0, 97, 255]), max_size=5).map(bytes)


@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4)), st.lists(WORDS))
def test_transducer_accepts_exactly_the_compiled_words(entries, other_words):
    transducer = Transducer.compile(sorted(entries.items()))
    assert transduce_words(transducer, [*entries, *other_words]) == entries


def test_transducer_shares_suffixes_and_is_memory_mapped(tmp_path):
    entries = {
        b"talked": [1, 8],
        b"talking": [1, 9],
        b"walked": [2, 8],
        b"walking": [2, 9],
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries.items()).to_bytes())
    transducer = Transducer.open(tmp_path / "lexicon")
    assert len(transducer.keys) == len("tw" + "alk" + "ed" + "ing") + 1
    assert not transducer.keys.flags.owndata and not transducer.keys.flags.writeable
    assert transduce_words(transducer, [*entries, b"talk", b"walkings"]) == entries


def test_round_trips_edge_case_rows(spark, library):
    rows = [
        (1, "It's  a test<|endoftext|> of 123 words\n\n"),
        (1, "It's  a test<|endoftext|> of 123 words\n\n"),
        (2, None),
        (3, ""),
        (4, "ab" * 50_000),
        (5, " ".join(random_words(1, 100_000))),
        (None, "\x00é😀"),
    ]
    df = documents(spark, rows)
    codec = BpeCodec.compile(df, tokenizer_path(), lexicon_words=500)
    expected = [
        (doc_id, tuple(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    ]
    assert_rows(codec.round_trip(df), expected)
    assert_rows(
        codec.decode(codec.encode(df)), [(doc_id, text) for doc_id, _, text in expected]
    )


def test_handles_empty_input_and_invalid_token_ids(spark, library):
    empty_df = documents(spark, [])
    codec = BpeCodec.compile(empty_df, tokenizer_path())
    assert codec.encode(empty_df).count() == 0
    truncated_ids = library.encode("😀").ids[:1]
    rows = [(1, None), (2, [64, None, -1, 10**6, 65]), (3, truncated_ids)]
    decoded_df = codec.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    assert_rows(decoded_df, [(1, ""), (2, "ab"), (3, library.decode(truncated_ids))])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_path().with_name("word_bpe_49k.json"))
