"""String expressions. Null, the empty string and the red-list code 'NA' are distinct values."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

from taxaledger.vocabulary import MISSING

# No code point at or above this limit decomposes into an ASCII letter or digit.
_ACCENTED_CODE_POINT_LIMIT = 0x2200


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_present(text: Column | str) -> Column:
    """Return false for null or empty text, else true. Whitespace-only text counts as present."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def format_null(text: Column | str) -> Column:
    """Replace null with the `MISSING` placeholder used in published cells."""
    return coalesce(text, lit(MISSING))


def labelled(label: Column | str, text: Column | str) -> Column:
    """Format as 'label : text', replacing a null on either side with `MISSING`."""
    return concat(format_null(label), lit(" : "), format_null(text))


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name, collapse runs of spaces and tabs, and trim it. Accents are preserved."""
    return trim(regexp_replace(lower(name), "[ \t\N{NO-BREAK SPACE}]+", " "))


def fold_name(name: Column | str) -> Column:
    """Reduce a name to a-z and 0-9 for case-, accent- and punctuation-insensitive matching."""
    accented, unaccented = _build_accent_translation()
    return lower(
        regexp_replace(translate(name, accented, unaccented), "[^A-Za-z0-9]", "")
    )


def french_sort_keys(text: Column | str) -> list[Column]:
    """Return sort keys for French collation, with ties broken by byte order and nulls last."""
    return [collate(text, "fr").asc_nulls_last(), as_column(text).asc_nulls_last()]


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the characters whose NFD form starts with an ASCII letter, and those base letters.

    Spark has no Unicode normalisation, but `translate` with this mapping has the same effect here.
    """
    chars = map(chr, range(0x80, _ACCENTED_CODE_POINT_LIMIT))
    base_chars = {char: unicodedata.normalize("NFD", char)[0] for char in chars}
    translation = {
        char: base for char, base in base_chars.items() if re.match("[A-Za-z]", base)
    }
    return "".join(translation), "".join(translation.values())
