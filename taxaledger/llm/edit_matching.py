"""Approximate word sequence matching: filter on exact pieces, then verify with Myers' algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxaledger.llm.arrays import lengths_to_offsets, ranges, window_hashes
from taxaledger.llm.words import TokenisedTexts

# Scripts written without spaces. Each of their characters is treated as a word.
_UNSPACED_SCRIPTS_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)
# The leading bits of a piece's hash index a prefilter table that cheaply rejects most positions.
_PREFILTER_BITS = 22
_PREFILTER_SHIFT = np.uint64(64 - _PREFILTER_BITS)
# Wider pieces would be no more selective. The thresholds cap a piece's frequency across all items.
_MAX_WIDTH = 6
_FREQUENCY_THRESHOLDS = (8, 64, 512, np.inf)
# Batch size for verification, measured in hits or in item words.
_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class WordSpans:
    """Spans of a shared `words` array, defined by `starts` and `lengths`."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> WordSpans:
        """Return the spans at the given indices."""
        return WordSpans(self.words, self.starts[rows], self.lengths[rows])


def hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words, lower-cased and stripped to letters and digits, and per-text offsets.

    Words are split on any Unicode whitespace. Words with no letters or digits are dropped.
    """
    tokens = TokenisedTexts.split(texts)
    lowered = pc.utf8_lower(tokens.vocabulary)
    cleaned = pc.replace_substring_regex(lowered, r"[^\pL\pM\pN\pZ\x{85}]+", "")
    parts = pc.utf8_split_whitespace(
        pc.replace_substring_regex(cleaned, f"({_UNSPACED_SCRIPTS_PATTERN})", r" \1 ")
    )
    words = TokenisedTexts(
        parts.values, np.arange(len(parts.values)), parts.offsets.to_numpy()
    )
    words = words.select(words.is_spelt())
    counts = words.lengths[tokens.ids]
    hashes = words.hashes()[ranges(words.offsets[tokens.ids], counts)]
    return hashes, lengths_to_offsets(counts)[tokens.offsets]


def myers_distances(patterns: WordSpans, texts: WordSpans) -> np.ndarray:
    """Return the minimum edit distance between each non-empty pattern and any span of its text.

    Implements the bit-parallel algorithm of Myers (1999). A column of the edit distance matrix is
    stored as two bit vectors, its positive and negative vertical deltas. The vectors of all patterns
    are packed into two big integers, separated by guard bits that stop carries, so all pairs are
    processed at once.
    """
    widths = patterns.lengths + 1
    symbols = patterns.words.take(ranges(patterns.starts, widths), mode="clip")
    last_positions = lengths_to_offsets(widths)[1:] - 2
    is_pattern_bit = np.ones(len(symbols), bool)
    is_pattern_bit[last_positions + 1] = False

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def get_last_bits(vector: int) -> np.ndarray:
        vector_bytes = np.frombuffer(
            vector.to_bytes(len(symbols) // 8 + 1, "little"), np.uint8
        )
        return vector_bytes[last_positions >> 3] >> (last_positions & 7) & 1

    mask = pack_bits(is_pattern_bit)
    vert_pos = mask
    vert_neg = 0
    distances = patterns.lengths.copy()
    min_distances = patterns.lengths.copy()
    for step in range(texts.lengths.max()):
        column = np.repeat(texts.words.take(texts.starts + step, mode="clip"), widths)
        equal = pack_bits(symbols == column) & mask | vert_neg
        diag_zero = (((equal & vert_pos) + vert_pos ^ vert_pos) | equal) & mask
        horiz_pos = vert_neg | mask & ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distances += get_last_bits(horiz_pos) - get_last_bits(horiz_neg)
        np.minimum(
            min_distances, distances, out=min_distances, where=step < texts.lengths
        )
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = diag_zero & horiz_pos << 1
    return min_distances


@dataclass(frozen=True)
class PieceIndex:
    """Index of benchmark items, with k + 1 pieces (word n-grams) for an item that allows k edits.

    Pieces do not overlap and an edit changes at most one, so by the pigeonhole principle any match
    within the edit budget contains an unchanged piece. The piece arrays are sorted by `piece_hashes`.
    """

    items: WordSpans
    budgets: np.ndarray
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_starts: np.ndarray
    piece_widths: tuple[int, ...]
    sieve: np.ndarray

    @classmethod
    def build(cls, texts: pa.Array, error_percent: int) -> PieceIndex:
        """Index every item with at least one word, allowing edits to `error_percent` percent of its words."""
        words, offsets = hash_normalised_words(texts)
        items = WordSpans(words, offsets[:-1], np.diff(offsets))
        budgets = items.lengths * error_percent // 100
        widths = set()
        hashes = [words[:0]]
        positions = [offsets[:0]]
        for width, starts in _select_rare_pieces(items, budgets + 1):
            widths.add(width)
            hashes.append(window_hashes(words, width)[starts])
            positions.append(starts)
        order = np.argsort(np.concatenate(hashes))
        hashes = np.concatenate(hashes)[order]
        positions = np.concatenate(positions)[order]
        piece_items = np.searchsorted(offsets, positions, "right") - 1
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> _PREFILTER_SHIFT] = True
        return cls(
            items,
            budgets,
            hashes,
            piece_items,
            positions - offsets[piece_items],
            tuple(widths),
            prefilter,
        )

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance of each (text, item) index pair within the item's edit budget."""
        words, offsets = hash_normalised_words(texts)
        min_distances: dict[tuple[int, int], int] = {}
        for positions, pieces in self.hits(words):
            rows, items, windows = self._windows(words, offsets, positions, pieces)
            for batch in _batch_by_length(windows.lengths, self.items.lengths[items]):
                distances = myers_distances(
                    self.items.take(items[batch]), windows.take(batch)
                )
                is_match = distances <= self.budgets[items[batch]]
                pairs = zip(
                    rows[batch][is_match].tolist(), items[batch][is_match].tolist()
                )
                for pair, distance in zip(pairs, distances[is_match].tolist()):
                    min_distances[pair] = min(
                        distance, min_distances.get(pair, distance)
                    )
        return min_distances

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions and piece indices of all exact piece matches, in batches."""
        for width in self.piece_widths:
            hashes = window_hashes(words, width)
            candidates = np.flatnonzero(
                self.sieve[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
            )
            starts = np.searchsorted(self.piece_hashes, hashes[candidates], "left")
            counts = (
                np.searchsorted(self.piece_hashes, hashes[candidates], "right") - starts
            )
            for batch in _split_into_batches(np.flatnonzero(counts), counts):
                yield np.repeat(candidates[batch], counts[batch]), ranges(
                    starts[batch], counts[batch]
                )

    def _windows(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, WordSpans]:
        """Return the text indices, item indices and candidate windows around the hits, merging overlaps."""
        texts = np.searchsorted(offsets, positions, "right") - 1
        items = self.piece_items[pieces]
        aligned_starts = positions - self.piece_starts[pieces]
        order = np.lexsort((aligned_starts, items, texts))
        texts = texts[order]
        items = items[order]
        aligned_starts = aligned_starts[order]

        padding = self.budgets[items]
        starts = np.maximum(aligned_starts - padding, offsets[texts])
        ends = np.minimum(
            aligned_starts + self.items.lengths[items] + padding, offsets[texts + 1]
        )
        is_new_window = np.ones(len(order), bool)
        is_new_window[1:] = (
            (np.diff(texts) != 0) | (np.diff(items) != 0) | (starts[1:] > ends[:-1])
        )
        merged = WordSpans(
            words,
            starts[is_new_window],
            ends[np.roll(is_new_window, -1)] - starts[is_new_window],
        )
        return texts[is_new_window], items[is_new_window], merged


def _select_rare_pieces(
    items: WordSpans, piece_counts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the widths and starts of `piece_counts` pieces per item, preferring rare, then wide pieces.

    Items often share boilerplate. A piece inside it would make them all candidates wherever it occurs.
    """
    max_widths = np.minimum(items.lengths // piece_counts, _MAX_WIDTH)
    is_pending = max_widths > 0

    @cache
    def count_ngrams(width: int) -> np.ndarray:
        distinct = np.unique_all(window_hashes(items.words, width))
        return distinct.counts[distinct.inverse_indices]

    for max_frequency, width in product(
        _FREQUENCY_THRESHOLDS, range(_MAX_WIDTH, 0, -1)
    ):
        # Single words are too common in any corpus, so use them only when no wider piece fits.
        candidates = np.flatnonzero(
            is_pending & (np.minimum(max_widths, 2) <= width) & (width <= max_widths)
        )
        if len(candidates):
            allowed_starts = np.flatnonzero(count_ngrams(width) <= max_frequency)
            fits, starts = _place_pieces(
                items.take(candidates), piece_counts[candidates], allowed_starts, width
            )
            is_pending[candidates[fits]] = False
            if fits.any():
                yield width, starts


def _place_pieces(
    items: WordSpans, piece_counts: np.ndarray, allowed_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each piece at its earliest allowed start. Return a mask of items that fit, and their piece starts."""
    allowed_starts = np.append(allowed_starts, len(items.words))
    piece_offsets = lengths_to_offsets(piece_counts)
    starts = np.zeros(piece_offsets[-1], np.int64)
    next_free = items.starts.copy()
    rows = np.arange(len(piece_counts))
    for piece_idx in range(piece_counts.max()):
        rows = rows[piece_counts[rows] > piece_idx]
        start = allowed_starts.take(
            np.searchsorted(allowed_starts, next_free[rows]), mode="clip"
        )
        starts[piece_offsets[rows] + piece_idx], next_free[rows] = start, start + width
    fits = next_free <= items.starts + items.lengths
    return fits, starts[np.repeat(fits, piece_counts)]


def _batch_by_length(lengths: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of row indices whose `lengths` differ by less than a factor of two."""
    exponents = np.frexp(lengths)[1]
    for exponent in np.unique(exponents):
        yield from _split_into_batches(np.flatnonzero(exponents == exponent), sizes)


def _split_into_batches(rows: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes[rows])[:-1] // _AT_ONCE)) + 1
    )
    return np.split(rows, split_points) if len(rows) else []
