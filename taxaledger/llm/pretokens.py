r"""Pre-tokenise texts into the words that byte-level BPE encodes independently.

This is a vectorised equivalent of the standard pre-tokenisation regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from taxaledger.llm.arrays import to_binary_column, unpack_binary_column, to_code_points

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letter and number code points added in Unicode 16. Tokenizer files are interpreted with that
# version, but `unicodedata` only supports it from Python 3.14.
_NEW_LETTER_RANGES = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 "
    "1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C "
    "18CFF 1E5D0-1E5ED 1E5F0"
)
_NEW_NUMBER_RANGES = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
# There are no letters, numbers or whitespace in this Unicode plane or above.
_FIRST_UNUSED_CODE_POINT = 0x40000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of words and each text's offset into it."""
    code_points, offsets = to_code_points(texts)
    char_classes = _build_char_class_table().take(code_points, mode="clip")
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for position, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + position] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    data, _ = unpack_binary_column(texts)
    character_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    boundaries = np.flatnonzero(is_word_start)
    words = to_binary_column(data, character_starts[boundaries]).view(pa.string())
    return words, np.searchsorted(boundaries, offsets)


@cache
def _build_char_class_table() -> np.ndarray:
    def classify(character: str) -> int:
        if character.isspace() and not "\x1c" <= character <= "\x1f":
            return _SPACE
        return {"L": _LETTER, "N": _NUMBER}.get(
            unicodedata.category(character)[0], _OTHER
        )

    char_classes = np.array(
        [
            classify(chr(code_point))
            for code_point in range(_FIRST_UNUSED_CODE_POINT + 1)
        ],
        np.uint8,
    )
    for hex_ranges, char_class in (
        (_NEW_LETTER_RANGES, _LETTER),
        (_NEW_NUMBER_RANGES, _NUMBER),
    ):
        for hex_range in hex_ranges.split():
            first, _, last = hex_range.partition("-")
            char_classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return char_classes
