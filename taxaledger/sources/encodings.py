"""Strict decoding of delivered lines using their declared encoding.

Spark's text reader returns unvalidated bytes as a string and later renders invalid UTF-8 as U+FFFD.
Its `decode` supports few encodings, so single-byte encodings are read as Latin-1, which maps each
byte to one character, and then translated.
"""

import codecs
from contextlib import suppress
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, encode, is_valid_utf8, lit, translate, when

UTF_8 = "UTF-8"
_LATIN_1 = "ISO-8859-1"


def check_encoding(encoding: str) -> None:
    """Raise unless the encoding is UTF-8 or a single-byte extension of ASCII."""
    if not _is_utf_8(encoding):
        _decoding_table(encoding)


def to_byte_string(raw: Column) -> Column:
    """Map each byte of `raw` to one character, so that string functions cannot corrupt it."""
    return F.decode(raw.cast("binary"), _LATIN_1)


def from_byte_string(text: Column) -> Column:
    """Restore the raw bytes from the output of `to_byte_string`."""
    return encode(text, _LATIN_1).cast("string")


def decode(raw: Column, encoding: str) -> Column:
    """Decode the bytes of `raw`, returning null if they are invalid in `encoding`."""
    if _is_utf_8(encoding):
        return when(is_valid_utf8(raw), raw)
    charmap = _decoding_table(encoding)
    text = to_byte_string(raw)
    remapped = {
        byte: character for byte, character in charmap.items() if ord(character) != byte
    }
    translated = translate(
        text, "".join(map(chr, remapped)), "".join(remapped.values())
    )
    unchanged = when(_contains_only(text, charmap.keys() - remapped.keys()), text)
    return unchanged.when(_contains_only(text, set(charmap)), translated)


def with_decoded_text(lines: DataFrame, text: Column) -> DataFrame:
    """Replace `line_text` with the decoded `text`, keeping undecodable lines in `raw_hex`."""
    raw_hex = when(col("_text").isNull(), F.hex("line_text"))
    decoded_df = lines.withColumn("_text", text)
    return decoded_df.withColumns({"raw_hex": raw_hex, "line_text": col("_text")}).drop(
        "_text"
    )


def _is_utf_8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


@cache
def _decoding_table(encoding: str) -> dict[int, str]:
    """Map each byte defined by the encoding to its character."""
    charmap = {}
    for byte in range(256):
        with suppress(UnicodeError):
            charmap[byte] = codecs.getincrementaldecoder(encoding)().decode(
                bytes([byte])
            )
    if "" in charmap.values() or any(charmap.get(n) != chr(n) for n in range(128)):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return charmap


def _contains_only(text: Column, allowed: set[int]) -> Column:
    disallowed = "".join(rf"\x{byte:02x}" for byte in range(256) if byte not in allowed)
    return ~text.rlike(f"[{disallowed}]") if disallowed else lit(True)
