"""Align two tokenisations of the same bytes by skipping along diagonals.

Where both share token boundaries, token `i` of A is token `i + shift` of B: a diagonal of the
alignment. A galloping search compares the two arrays of token end offsets at that shift to find
where the diagonal ends, and the whole run is skipped at once. Only the mismatched group after it is
scanned token by token, up to the next shared boundary, which gives the new shift.

To vectorise this in numpy, the arrays are split at shared boundaries into lanes that advance in lockstep.
"""

import numpy as np

from taxaledger.llm.arrays import ranges

# Number of tokens between candidate lane boundaries.
LANE_TOKENS = 128


def find_overlapping_spans(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of B tokens that each A token overlaps, as start and stop arrays.

    Both inputs must be strictly increasing and end with the same value.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last_overlaps = np.empty(len(a_ends), np.int64)
    i, j, stops = _split_into_lanes(a_ends, b_ends)
    runs = []
    while len(i):
        lengths = matching_run_lengths(a_ends, b_ends, i, j, stops - i)
        runs.append((i, j, lengths))
        is_active = i + lengths < stops
        i = (i + lengths)[is_active]
        j = (j + lengths)[is_active]
        stops = stops[is_active]
        i, j = _resolve_groups(a_ends, b_ends, i, j, last_overlaps)
        is_active = i < stops
        i = i[is_active]
        j = j[is_active]
        stops = stops[is_active]
    i, j, lengths = map(np.concatenate, zip(*runs))
    last_overlaps[ranges(i, lengths)] = ranges(j, lengths)
    next_starts = last_overlaps + (b_ends[last_overlaps] == a_ends)
    return np.append(0, next_starts[:-1]), last_overlaps + 1


def matching_run_lengths(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of `a_ends[i:]` and `b_ends[j:]` per lane, capped at `limits`.

    Each probe compares every offset it covers, since the two sides may diverge and realign within it.
    """
    lengths = (a_ends[i] == b_ends[j]).astype(np.int64)
    lanes, width = np.flatnonzero(lengths), 2
    while len(lanes):
        steps = np.arange(width - 1, 2 * width - 1)[:, None]
        a_window = a_ends.take(i[lanes] + steps, mode="clip")
        is_match = np.logical_and.accumulate(
            a_window == b_ends.take(j[lanes] + steps, mode="clip")
        )
        lengths[lanes] += is_match.sum(0)
        lanes = lanes[is_match[-1] & (lengths[lanes] < limits[lanes])]
        width = 2 * width
    return np.minimum(lengths, limits)


def _split_into_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's start index in A, start index in B, and stop index in A."""
    a_candidates = np.add.outer(
        np.arange(LANE_TOKENS, len(a_ends) - 4, LANE_TOKENS), np.arange(4)
    )
    b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
    is_shared = b_ends[b_candidates] == a_ends[a_candidates]
    is_first_shared = is_shared & (is_shared.cumsum(1) == 1)
    i = a_candidates[is_first_shared] + 1
    j = b_candidates[is_first_shared] + 1
    return np.append(0, i), np.append(0, j), np.append(i, len(a_ends))


def _resolve_groups(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    last_overlaps: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each lane past its next shared boundary, updating `last_overlaps` in place."""
    next_i = i.copy()
    next_j = j.copy()
    lanes = np.arange(len(i))
    while len(lanes):
        end_diff = a_ends[i] - b_ends[j]
        last_overlaps[i] = j
        i, j = i + (end_diff <= 0), j + (end_diff >= 0)
        next_i[lanes], next_j[lanes] = i, j
        unresolved = np.flatnonzero(end_diff)
        i = i[unresolved]
        j = j[unresolved]
        lanes = lanes[unresolved]
    return next_i, next_j
