"""Column expressions for parsing a single line of delimited text.

Spark's CSV reader is unsuitable for deliveries: it applies one header to all files, cannot
distinguish an empty field from a missing one and silently repairs malformed quoting.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from taxaledger.sources.encodings import UTF_8, check_encoding

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Dialect:
    """Parsing options for a file kind: delimiter, null markers, trimming, quoting and encoding."""

    delimiter: str = ";"
    missing: tuple[str, ...] = ("null",)
    trim: bool = True
    undouble_quotes: bool = False
    encoding: str = UTF_8

    def __post_init__(self):
        check_encoding(self.encoding)
        if (
            len(self.delimiter) != 1
            or self.delimiter == '"'
            or self.delimiter.isalnum()
        ):
            raise ValueError(f"{self.delimiter!r} cannot be a delimiter")

    def fields(self, line: Column) -> Column:
        """Split a line into fields without enclosing quotes; null if quoting violates RFC 4180."""
        delimiter = f"\\{self.delimiter}"
        # Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
        quoted_pattern = '(?:[^"]++|"")*+'
        unquoted_pattern = f'[^"{delimiter}]*+'
        field_pattern = f'(?:"{quoted_pattern}"|{unquoted_pattern})'
        has_valid_quoting = line.rlike(
            rf"\A{field_pattern}(?:{delimiter}{field_pattern})*+\z"
        )
        content_pattern = lit(
            f'{delimiter}"?+((?<="){quoted_pattern}|{unquoted_pattern})'
        )
        contents = regexp_extract_all(
            concat(lit(self.delimiter), line), content_pattern
        )
        return when(~line.contains('"'), split(line, delimiter)).when(
            has_valid_quoting, contents
        )

    def column_names(self, header: Column) -> Column:
        """Parse a header into lowercase column names; null if it is empty or badly quoted."""
        line = regexp_replace(header, rf"\A{BYTE_ORDER_MARK}", "")
        names = transform(self.fields(line), lambda name: lower(_unescape_quotes(name)))
        return when(line != "", names)

    def value(self, field: Column) -> Column:
        """Trim and unescape a raw field as configured, converting null markers to null."""
        text = F.trim(field) if self.trim else field
        for null_marker in self.missing:
            text = nullif(text, lit(null_marker))
        return _unescape_quotes(text) if self.undouble_quotes else text


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))
