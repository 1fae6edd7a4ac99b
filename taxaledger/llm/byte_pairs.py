"""Byte-level BPE vocabulary: load a tokenizer file, encode a single word, and decode token ids."""

from __future__ import annotations

import json
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: token id to bytes, byte to token id, and id pair to (rank, merged id)."""

    token_bytes: pa.Array
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a JSON tokenizer file. Truncation and padding settings are ignored.

        Raises ValueError if the file requires features beyond plain byte-level BPE.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_to_char = _byte_to_unicode_table()
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

        id_to_bytes = {
            n: bytes(map(char_to_byte.get, t))
            for t, n in vocab.items()
            if t not in special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        return cls(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            [vocab[char] for char in byte_to_char],
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            },
            special_ids,
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode one word as token ids by repeatedly merging the lowest-ranked, leftmost pair.

        Uses a heap over a doubly linked list to run in O(n log n) for words of any length.
        """
        get_merge = self.merges.get
        # The trailing None is a sentinel for both ends of the list, since index -1 also points to it.
        ids = [*map(self.byte_ids.__getitem__, word), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(word)))
        heap = [
            (m, pos) for pos, m in enumerate(map(get_merge, zip(ids, ids[1:]))) if m
        ]
        heapify(heap)
        while heap:
            merge, left = heappop(heap)
            right = next_pos[left]
            if get_merge((ids[left], ids[right])) is not merge:
                continue
            ids[left], ids[right] = merge[1], None
            previous = prev_pos[left]
            following = next_pos[right]
            next_pos[left], prev_pos[following] = following, left
            if candidate := get_merge((ids[previous], merge[1])):
                heappush(heap, (candidate, previous))
            if candidate := get_merge((merge[1], ids[following])):
                heappush(heap, (candidate, left))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD.

        Null lists decode to an empty string. Null and unknown ids are skipped.
        """
        ids = ids.fill_null([])
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(is_known, flat_ids, None)).fill_null(
            b""
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return [data.decode("utf-8", "replace") for data in joined.to_pylist()]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(o) for token in spec["added_tokens"] for o in token_options
        )
    )


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the rest to U+0100 onwards."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(b) if chr(b).isprintable() and b != 32 else next(fallback_chars)
        for b in range(256)
    ]
