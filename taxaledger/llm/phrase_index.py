"""Count occurrences of indexed phrases and their adjacent words in batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxaledger.llm.arrays import (
    to_binary_column,
    unpack_binary_column,
    lengths_to_offsets,
)

# Position of a counted word relative to its phrase; `ITSELF` counts the phrase alone.
BEFORE, ITSELF, AFTER = -1, 0, 1

# Segment delimiters, which phrases cannot span, and word delimiters.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORD_ENDS = b" \t"
_DELIMITER_TRANSLATION = bytes.maketrans(
    _PIECE_ENDS + _WORD_ENDS, b"." * len(_PIECE_ENDS) + b" " * len(_WORD_ENDS)
)


@dataclass(frozen=True)
class SegmentedWords:
    """Dictionary-encoded words of a batch of texts, with segment boundaries.

    `opens` flags the words that start a segment and has a True sentinel after the last word.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    opens: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> SegmentedWords:
        """Lower-case A-Z, segment on punctuation and line breaks, then tokenise on spaces and tabs."""
        data, offsets = unpack_binary_column(texts)
        data = np.frombuffer(
            data.tobytes().translate(_DELIMITER_TRANSLATION.lower()), np.uint8
        )
        is_segment_end = data == ord(".")
        in_word = ~is_segment_end & (data != ord(" "))
        continues_word = np.append(False, in_word) & np.append(in_word, False)
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

        word_bytes = pa.array(data).filter(in_word).to_numpy()
        encoded = (
            to_binary_column(word_bytes, lengths_to_offsets(lengths))
            .view(pa.string())
            .dictionary_encode()
        )
        text_offsets = np.searchsorted(starts, offsets)
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[text_offsets] = is_segment_start[
            np.searchsorted(starts, np.flatnonzero(is_segment_end))
        ] = True
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_offsets,
            is_segment_start,
        )

    def count_pairs(
        self, group_ids: np.ndarray, positions: np.ndarray | slice
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the distinct (group id, word) pairs at `positions` and their counts."""
        keys = group_ids.astype(np.int64) << 32 | self.ids[positions]
        keys, counts = np.unique(keys, return_counts=True)
        return keys >> 32, self.vocabulary.take(keys & 0xFFFFFFFF), counts


@dataclass(frozen=True)
class PhraseIndex:
    """A trie of phrases in reverse word order, with one root per language.

    A node is a row index into `langs` and `phrases`. Each level stores its nodes, keyed by parent
    node and added word.
    """

    langs: pa.DictionaryArray
    phrases: pa.Array
    is_visited: np.ndarray
    vocabulary: pa.Array
    levels: list[tuple[pa.Array, np.ndarray]]

    @classmethod
    def build(cls, table: pa.Table) -> PhraseIndex:
        """Index distinct (`lang`, `phrase`, `is_visited`) rows, which must include every suffix."""
        langs = table["lang"].combine_chunks().dictionary_encode()
        phrases = table["phrase"].combine_chunks()
        tokenised = pc.split_pattern(phrases, " ")
        words = tokenised.flatten().dictionary_encode()
        lengths = tokenised.value_lengths().to_numpy()
        word_ids = words.indices.to_numpy()
        ends = lengths_to_offsets(lengths)[1:]

        levels = []
        remaining = np.arange(len(table))
        parents = langs.indices.to_numpy()
        for depth in range(1, lengths.max() + 1):
            keys = pa.array(
                parents.astype(np.int64) << 32 | word_ids[ends[remaining] - depth]
            )
            is_complete = lengths[remaining] == depth
            levels.append((keys.filter(is_complete), remaining[is_complete]))
            parents = remaining[is_complete][
                pc.index_in(keys, levels[-1][0]).to_numpy()
            ][~is_complete]
            remaining = remaining[~is_complete]
        return cls(
            langs, phrases, table["is_visited"].to_numpy(), words.dictionary, levels
        )

    def count(self, langs: pa.Array, texts: pa.Array, max_words: int) -> Iterator[list]:
        """Yield node, side, word and count columns for a batch of texts.

        Every matched node gets an `ITSELF` count. Visited nodes shorter than `max_words` also get
        an `AFTER` count for each following word, and a `BEFORE` count only if the same word
        precedes every occurrence in the batch.
        """
        segments = SegmentedWords.split(texts)
        word_ids = _lookup_indices(segments.vocabulary, self.vocabulary)[segments.ids]
        nodes = np.repeat(
            _lookup_indices(langs, self.langs.dictionary), np.diff(segments.offsets)
        )
        starts = np.flatnonzero(nodes >= 0)
        nodes = nodes[starts]
        for depth, (keys, level_nodes) in enumerate(self.levels, 1):
            matches = _lookup_indices(
                pa.array(nodes.astype(np.int64) << 32 | word_ids[starts]), keys
            )
            starts = starts[matches >= 0]
            nodes = level_nodes[matches[matches >= 0]]
            counts = np.bincount(nodes, minlength=len(self.phrases))
            matched_nodes = np.flatnonzero(counts)
            yield _build_count_columns(
                ITSELF,
                matched_nodes,
                pa.repeat("", len(matched_nodes)),
                counts[matched_nodes],
            )
            if depth == max_words:
                return
            can_extend = self.is_visited[nodes] & ~segments.opens[starts + depth]
            yield _build_count_columns(
                AFTER,
                *segments.count_pairs(nodes[can_extend], starts[can_extend] + depth),
            )

            has_word_before = ~segments.opens[starts]
            starts = starts[has_word_before] - 1
            nodes = nodes[has_word_before]
            prev_word_ids = np.zeros(len(counts), np.int32)
            prev_word_ids[nodes] = segments.ids[starts]
            same_prev_counts = np.bincount(
                nodes[prev_word_ids[nodes] == segments.ids[starts]],
                minlength=len(counts),
            )
            same_prev_nodes = matched_nodes[
                (same_prev_counts == counts)[matched_nodes]
                & self.is_visited[matched_nodes]
            ]
            yield _build_count_columns(
                BEFORE,
                same_prev_nodes,
                segments.vocabulary.take(prev_word_ids[same_prev_nodes]),
                counts[same_prev_nodes],
            )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _build_count_columns(
    side: int, nodes: np.ndarray, words: pa.Array, counts: np.ndarray
) -> list:
    return [nodes.astype(np.int32), np.full(len(nodes), side, np.int8), words, counts]
