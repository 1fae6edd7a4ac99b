"""A two-level Bloom filter for detecting 64-bit hashes that may have been added more than once."""

import numpy as np

from taxaledger.llm.arrays import mix64

# Seven hash functions and 12 bits per row give a false positive rate of about 1 in 300.
NUM_HASHES = 7
BITS_PER_ROW = 12

# Column indices in the filter array: bits set at least once, and bits set at least twice.
SEEN, REPEATED = 0, 1


def create_empty_filter(capacity: int) -> np.ndarray:
    """Create an empty filter sized for `capacity` hashes."""
    return np.zeros((max(8, capacity * BITS_PER_ROW // 8), 2), np.uint8)


def add(bits: np.ndarray, hashes: np.ndarray) -> None:
    """Add hashes to a filter, in place."""
    positions, counts = np.unique(
        _bit_positions(hashes, 8 * len(bits)), return_counts=True
    )
    byte_indices, masks = _byte_indices_and_masks(positions)
    is_repeated = (counts > 1) | (bits[byte_indices, SEEN] & masks > 0)
    np.bitwise_or.at(bits[:, REPEATED], byte_indices[is_repeated], masks[is_repeated])
    np.bitwise_or.at(bits[:, SEEN], byte_indices, masks)


def may_be_duplicate(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes whose bits were all set at least twice."""
    byte_indices, masks = _byte_indices_and_masks(_bit_positions(hashes, 8 * len(bits)))
    return (bits[byte_indices, REPEATED] & masks > 0).all(axis=1)


def _bit_positions(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Compute the bit positions for each hash using double hashing."""
    steps = np.outer(mix64(hashes), np.arange(NUM_HASHES, dtype=np.uint64))
    return ((hashes[:, None] + steps) % np.uint64(num_bits)).astype(np.int64)


def _byte_indices_and_masks(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions >> 3, (1 << (positions & 7)).astype(np.uint8)
