"""A minimal acyclic finite-state transducer (FST) from byte strings to sequences of ids.

It is built from sorted words using the algorithm of Mihov and Maurel (2001). Common output
prefixes are pushed towards the start state and equivalent states are merged, so words share their
suffixes as well as their prefixes. It is serialised as four flat arrays, which are searched in
place in a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from taxaledger.llm.arrays import unpack_binary_column, lengths_to_offsets, ranges

# Every word ends with an arc labelled 0. A byte's label is its value plus one.
_END, _LABELS = 0, 257


@dataclass(frozen=True)
class Transducer:
    """An FST stored as arcs sorted by `keys` (state * 257 + label), with targets and outputs."""

    start: int
    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Transducer:
        """Build the minimal transducer from (word, ids) pairs. Words must be distinct and sorted."""
        states: dict[tuple, int] = {}
        # The states on the most recent word's path. Each is a list of arcs [label, output, target].
        path: list[list[list]] = [[]]

        def freeze_suffix(depth: int) -> None:
            while len(path) > depth + 1:
                arcs = tuple(map(tuple, path.pop()))
                path[-1][-1][2] = states.setdefault(arcs, len(states))

        previous = None
        for word, ids in entries:
            if previous is not None and word <= previous:
                raise ValueError("the words must be distinct and sorted")
            depth, remaining_ids = _common_prefix_length(previous or b"", word), tuple(
                ids
            )
            freeze_suffix(depth)
            for arcs, next_arcs in zip(path, path[1:]):
                output = arcs[-1][1]
                prefix_length = _common_prefix_length(output, remaining_ids)
                if prefix_length < len(output):
                    arcs[-1][1] = output[:prefix_length]
                    for arc in next_arcs:
                        arc[1] = output[prefix_length:] + arc[1]
                remaining_ids = remaining_ids[prefix_length:]
            for label in [*(byte + 1 for byte in word[depth:]), _END]:
                path[-1].append([label, remaining_ids, None])
                path.append([])
                remaining_ids = ()
            previous = word
        freeze_suffix(0)
        start = states.setdefault(tuple(map(tuple, path[0])), len(states))

        arcs = [
            (state, *arc)
            for state, state_arcs in enumerate(states)
            for arc in state_arcs
        ]
        return cls(
            start,
            np.array([state * _LABELS + label for state, label, _, _ in arcs], "<u4"),
            np.array([target for *_, target in arcs], "<u4"),
            lengths_to_offsets([len(output) for _, _, output, _ in arcs]).astype("<u4"),
            np.array(
                [output_id for _, _, output, _ in arcs for output_id in output], "<u4"
            ),
        )

    def to_bytes(self) -> bytes:
        """Serialise the transducer in the format that `open` memory-maps."""
        header = np.array([self.start, len(self.keys)], "<u4")
        parts = header, self.keys, self.targets, self.output_offsets, self.outputs
        return b"".join(part.tobytes() for part in parts)

    @classmethod
    def open(cls, path: str) -> Transducer:
        """Memory-map a file read-only, so that all workers on a machine share one copy."""
        mapped = np.asarray(np.memmap(path, "<u4", "r"))
        start, num_arcs = map(int, mapped[:2])
        return cls(
            start, *np.split(mapped[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        )

    def translate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words at once and return an acceptance mask, concatenated ids and offsets."""
        data, offsets = unpack_binary_column(words)
        labels = np.insert(data + np.uint32(1), offsets[1:], _END)
        accepted = np.zeros(len(words), bool)
        active_rows = np.arange(len(words) if len(self.keys) else 0)
        cursors = offsets[active_rows] + active_rows
        states = np.full(len(active_rows), self.start, np.uint32)
        visited_arcs = np.zeros(len(labels), np.int64)
        while len(active_rows):
            lookup_keys = states * _LABELS + labels[cursors]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            visited_arcs[cursors] = arcs
            has_arc = self.keys[arcs] == lookup_keys
            is_end = labels[cursors] == _END
            accepted[active_rows[has_arc & is_end]] = True
            still_active = np.flatnonzero(has_arc & ~is_end)
            active_rows = active_rows[still_active]
            cursors = cursors[still_active] + 1
            states = self.targets[arcs[still_active]]

        path_lengths = np.where(accepted, np.diff(offsets) + 1, 0)
        arcs = visited_arcs[ranges(offsets[:-1] + np.arange(len(words)), path_lengths)]
        starts = self.output_offsets[arcs].astype(np.int64)
        lengths = self.output_offsets[arcs + 1] - starts
        ids = self.outputs[ranges(starts, lengths)]
        return (
            accepted,
            ids,
            lengths_to_offsets(lengths)[lengths_to_offsets(path_lengths)],
        )


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    length = 0
    for a, b in zip(left, right):
        if a != b:
            break
        length += 1
    return length
