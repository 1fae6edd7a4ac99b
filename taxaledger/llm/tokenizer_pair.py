"""Encode texts with two tokenizers, ensuring that both outputs decode to identical bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxaledger.llm.arrays import (
    to_binary_column,
    unpack_binary_column,
    to_list_column,
    lengths_to_offsets,
)
from taxaledger.llm.byte_pairs import Vocabulary

# Size limit of each worker's cache of encoded words.
CACHE_BYTES = 32 << 20

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Unicode has no whitespace characters above this code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


@dataclass(frozen=True)
class Tokens:
    """The concatenated token `ids` of several texts, with each token's end byte offset in `ends`."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer (A), a SentencePiece tokenizer (B) and their id-to-bytes tables."""

    a_model: str
    b_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array

    @classmethod
    def load(
        cls, bpe_path: str | Path, sentencepiece_path: str | Path
    ) -> TokenizerPair:
        """Load both models. Raises ValueError if a token of either could span two words."""
        b_model = Path(sentencepiece_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=b_model)
        b_bytes = [
            _piece_bytes(processor, piece_id)
            for piece_id in range(processor.vocab_size())
        ]
        if any(re.search(rb"(?s)[^ ] |.\n|\n.", piece) for piece in b_bytes):
            raise ValueError(f"{sentencepiece_path} has pieces that span words")
        a_model = Path(bpe_path).read_text(encoding="utf-8")
        a_bytes = Vocabulary.load(bpe_path).token_bytes
        return cls(a_model, b_model, a_bytes, pa.array(b_bytes, pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each text with A and B, adding a leading space but no special tokens.

        A text gets no tokens if it is empty or if either encoding fails to round-trip. Neither
        tokenizer crosses word boundaries, so each distinct word is encoded only once.
        """
        words, word_offsets = _split_words(pc.binary_join_element_wise("", texts, " "))
        words = words.dictionary_encode()
        entries, word_indices = (
            self._words.look_up(words.dictionary),
            words.indices.to_numpy(),
        )
        mismatch_cumsum = lengths_to_offsets(
            ~entries["faithful"].to_numpy(zero_copy_only=False)[word_indices]
        )
        is_valid = (np.diff(mismatch_cumsum[word_offsets]) == 0) & (
            pc.binary_length(texts).to_numpy() > 0
        )
        word_counts = np.diff(word_offsets)
        word_indices = word_indices[np.repeat(is_valid, word_counts)]

        def build_tokens(column: str, token_bytes: pa.Array) -> Tokens:
            per_word = entries[column].take(word_indices)
            ids = per_word.flatten().to_numpy()
            ends = np.cumsum(
                pc.binary_length(token_bytes).to_numpy()[ids], dtype=np.int32
            )
            return Tokens(
                ids,
                ends,
                per_word.offsets.to_numpy()[lengths_to_offsets(word_counts * is_valid)],
            )

        return build_tokens("a", self.a_bytes), build_tokens("b", self.b_bytes)

    @cached_property
    def _words(self) -> _WordCache:
        return _WordCache(self)


class _WordCache:
    """Caches token ids by word. Evicts the newest entries, since frequent words appear early."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._spellings = pair.a_bytes, pair.b_bytes
        self._a = Tokenizer.from_str(pair.a_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=pair.b_model)
        self._known = self._encode(pa.array([" "]))

    def look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return token ids `a` and `b` for distinct words, and whether both round-trip (`faithful`)."""
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            self._known = pa.concat_batches(
                [self._known, self._encode(words.take(misses))]
            )
        entries = self._known.take(cache_indices)
        if self._known.nbytes > CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        return entries

    def _encode(self, words: pa.Array) -> pa.RecordBatch:
        texts = words.to_pylist()
        a_encoded = self._a.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(a_encoded.word_ids, np.arange(len(texts) + 1))
        a_ids = to_list_column(np.array(a_encoded.ids, np.int32), offsets)
        # B prepends a space to its input. Isolate it with a newline, which never merges into a piece.
        b_prefixed = self._b.encode(["\n" + text for text in texts], num_threads=1)
        b_ids = pc.list_slice(
            pa.array(b_prefixed, a_ids.type), len(self._b.encode("\n"))
        )

        def check_round_trip(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
            pieces = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values))
            return pc.equal(pc.binary_join(pieces, b""), words.view(pa.binary()))

        is_lossless = pc.and_(*map(check_round_trip, (a_ids, b_ids), self._spellings))
        return pa.record_batch(
            {"word": words, "a": a_ids, "b": b_ids, "faithful": is_lossless}
        )


def _piece_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    return piece.replace(_SPACE_MARKER, " ").encode()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-empty texts before each space or newline that is not preceded by whitespace."""
    data, offsets = unpack_binary_column(texts)
    is_word_start = np.append((data == ord(" ")) | (data == ord("\n")), False)
    separators = np.flatnonzero(is_word_start[2:]) + 2
    is_word_start[separators] = ~_build_whitespace_suffix_table()[
        data[separators - 2], data[separators - 1]
    ]
    is_word_start[:2] = False
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return to_binary_column(data, starts).view(pa.string()), np.searchsorted(
        starts, offsets
    )


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of whether UTF-8 text may end in whitespace, given its last two bytes."""
    table = np.zeros((256, 256), bool)
    for character in filter(
        str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
    ):
        *leading, last = character.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table
