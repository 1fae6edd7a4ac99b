"""Batch tokenisation with dictionary encoding, so each distinct token is stored and hashed once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxaledger.llm.arrays import (
    unpack_binary_column,
    lengths_to_offsets,
    ranges,
    row_sums,
    mix64,
)


@dataclass(frozen=True)
class TokenisedTexts:
    """A batch of tokenised texts: text `i` is `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenisedTexts:
        """Lowercase ASCII letters, split on ASCII whitespace and drop empty tokens."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        tokenised = cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
        return tokenised.select(tokenised.is_spelt())

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def is_spelt(self) -> np.ndarray:
        """Return a boolean mask of the non-empty tokens across all texts."""
        return (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.ids]

    def select(self, mask: np.ndarray) -> TokenisedTexts:
        """Return the texts with only the tokens for which `mask` is true."""
        if mask.all():
            return self
        return TokenisedTexts(
            self.vocabulary, self.ids[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each token of each text."""
        return hash_strings(self.vocabulary)[self.ids]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across batches and machines."""
    data, offsets = unpack_binary_column(strings)
    positions = ranges(np.ones(len(strings), np.int64), np.diff(offsets)).view(
        np.uint64
    )
    return mix64(row_sums(mix64(positions << np.uint64(8) | data), offsets))


def hash_rows(columns: Sequence[pa.Array]) -> np.ndarray:
    """Return a 64-bit hash of each row. Columns must hold non-null strings or integers."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        if pa.types.is_integer(column.type):
            hashes = mix64(hashes + column.to_numpy().astype(np.uint64))
        else:
            encoded = column.dictionary_encode()
            hashes = mix64(
                hashes + hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
            )
    return hashes
