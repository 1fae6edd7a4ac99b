"""Word shingling for batches of texts, with bottom-k sketches and exact Jaccard comparison."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxaledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_column,
    lengths_to_offsets,
    ranges,
    row_sums,
    mix64,
)
from taxaledger.llm.words import TokenisedTexts, hash_strings


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have at least `percent`% Jaccard similarity.

    A sketch keeps the `sketch_size` smallest shingle hashes. The sketch filter rejects a truly
    similar pair with a probability below `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")
        if self.min_shared < 1:
            raise ValueError("the sketches are too small for this similarity")

    @cached_property
    def min_shared(self) -> int:
        """The minimum number of shared hashes in a full union sketch for a candidate pair."""
        size = self.sketch_size
        threshold = self.percent / 100
        cdf = 0.0
        for shared in range(size):
            cdf += (
                math.comb(size, shared)
                * threshold**shared
                * (1 - threshold) ** (size - shared)
            )
            if cdf > self.miss_probability:
                return shared
        return size


@dataclass(frozen=True)
class SortedSets:
    """Sorted integer sets in a flat array: set `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> SortedSets:
        """Sort each row of `values` in place and return the deduplicated rows."""
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values) + 1, bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[offsets] = True
        return cls(values[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets])

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of values in each set."""
        return np.diff(self.offsets)

    def lowest(self, count: int) -> SortedSets:
        """Return the `count` smallest values of each set."""
        sizes = np.minimum(self.sizes, count)
        return SortedSets(
            self.values[ranges(self.offsets[:-1], sizes)], lengths_to_offsets(sizes)
        )

    def take(self, indices: np.ndarray) -> SortedSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return SortedSets(
            self.values[ranges(self.offsets[indices], sizes)], lengths_to_offsets(sizes)
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]


def shingle_columns(
    words: TokenisedTexts, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word ids per shingle position, and the offsets of each text's shingles.

    A text with at least one word but fewer than `width` has one shingle, padded with an unused id.
    """
    lengths = words.lengths
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.full(padded_offsets[-1], len(words.vocabulary))
    padded[ranges(padded_offsets[:-1], lengths)] = words.ids
    starts = ranges(padded_offsets[:-1], counts)
    return [padded[starts + position] for position in range(width)], lengths_to_offsets(
        counts
    )


def hashed_shingles(words: TokenisedTexts, width: int) -> SortedSets:
    """Return each text's shingle hashes, using the hash function shared by all sketches."""
    columns, offsets = shingle_columns(words, width)
    word_hashes = np.append(hash_strings(words.vocabulary), GOLDEN_GAMMA)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[column]
    return SortedSets.of(mix64(hashes).view(np.int64), offsets)


def exact_shingles(words: TokenisedTexts, width: int) -> SortedSets:
    """Return each text's shingles as collision-free ids starting at 0."""
    columns, offsets = shingle_columns(words, width)
    shingle_ids = columns[0]
    for column in columns[1:]:
        pairs = pa.array(shingle_ids * (len(words.vocabulary) + 1) + column)
        shingle_ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
    return SortedSets.of(shingle_ids, offsets)


def word_digests(words: TokenisedTexts) -> list[bytes]:
    """Return a cryptographic digest of each text's word sequence."""
    joined = pc.binary_join(
        to_list_column(words.vocabulary.take(words.ids), words.offsets), " "
    )
    return [
        hashlib.blake2b(text.as_buffer(), digest_size=16).digest() for text in joined
    ]


class ShingleComparator:
    """Vectorised one-to-many similarity checks within a bounded group of texts."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig) -> None:
        self._words = TokenisedTexts.split(texts)
        self._similarity = config
        hashed = hashed_shingles(self._words, config.shingle_words)
        sketches = hashed.lowest(config.sketch_size)
        distinct, ranks = np.unique(sketches.values, return_inverse=True)
        self._sketches = SortedSets(ranks, sketches.offsets)
        self._rank_count = len(distinct)

    def similar(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Return the candidates that pass both the sketch filter and the exact test against `row`."""
        filtered = candidate_rows[self.passes_estimate(row, candidate_rows)]
        return (
            filtered[self.passes_exact_test(row, filtered)]
            if len(filtered)
            else filtered
        )

    def passes_estimate(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Check whether each candidate shares enough hashes with `row` in their union sketch."""
        query = self._sketches[row]
        candidates = self._sketches.take(candidate_rows)
        size = self._similarity.sketch_size
        percent = self._similarity.percent
        in_query = np.zeros(self._rank_count, bool)
        in_query[query] = True
        matches = np.flatnonzero(in_query[candidates.values])
        match_offsets = np.searchsorted(matches, candidates.offsets)
        counts = np.diff(match_offsets)

        # A value's rank in the union is the sum of its two ranks, minus the shared values below it.
        candidate_ranks = matches - np.repeat(candidates.offsets[:-1], counts)
        query_ranks = np.searchsorted(query, candidates.values[matches])
        union_ranks = (
            query_ranks + candidate_ranks - ranges(np.zeros_like(counts), counts)
        )
        shared = row_sums(union_ranks < size, match_offsets, np.int64)
        union = np.minimum(len(query) + candidates.sizes - counts, size)
        return (shared >= self._similarity.min_shared) | (
            100 * shared >= percent * union
        )

    def passes_exact_test(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Check the Jaccard similarity of the full shingle sets, using integer arithmetic."""
        sets, in_query = self._full_sets
        query = sets[row]
        candidates = sets.take(candidate_rows)
        in_query[query] = True
        shared = row_sums(in_query[candidates.values], candidates.offsets, np.int64)
        in_query[query] = False
        union = np.maximum(len(query) + candidates.sizes - shared, 1)
        return 100 * shared >= self._similarity.percent * union

    @cached_property
    def _full_sets(self) -> tuple[SortedSets, np.ndarray]:
        sets = exact_shingles(self._words, self._similarity.shingle_words)
        return sets, np.zeros(sets.values.max() + 1, bool)
