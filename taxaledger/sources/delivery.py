"""Read a delivery: source data as delimited text, with any number of files per kind.

Each file has its own header, column order and quoting. Lines are validated independently, so a
malformed line never affects adjacent ones.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    when,
)

from taxaledger.folders import HadoopDirectory
from taxaledger.functions.constants import constant_array
from taxaledger.functions.logic import first_failure
from taxaledger.operators.frames import union_with_source
from taxaledger.operators.joins import skew_aware_join
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.delimited import Dialect
from taxaledger.sources.encodings import UTF_8, decode, with_decoded_text
from taxaledger.sources.quoting import join_quoted_lines
from taxaledger.sources.schemas import SCHEMAS
from taxaledger.sources.tables import read_table
from taxaledger.sources.text_files import read_ended_lines, read_lines
from taxaledger.workspace import materialize, materialize_and_measure

FILE_KEY = ("file_kind", "file_name")

# Optional archive table that stores a delivery as one row per line.
LINES_TABLE = "delivery_lines"

# Rejection reasons for malformed lines, in the order they are checked.
BAD_ENCODING = "bad_encoding"
EMPTY_LINE = "empty_line"
BAD_QUOTING = "bad_quoting"
WRONG_FIELD_COUNT = "wrong_width"

# Broadcast threshold for joining the headers (one per file) to the lines.
HEADER_BROADCAST_BYTES = 4 << 20

# Columns added at read time, and one that is optional because no published table uses it.
_ADDED_COLUMNS = ("ord", "season")
_OPTIONAL_COLUMNS = {"cd_sup"}


@dataclass(frozen=True)
class FileKind:
    """A kind of delivered file and the `schema` of the source table it populates.

    `pattern` is a file glob relative to the input directory; it defaults to a subdirectory named
    after the kind. `multiline` allows line breaks in quoted fields, at the cost of an extra pass
    over the lines. A stray quote still invalidates only its own line.
    """

    schema: Mapping[str, str]
    dialect: Dialect = Dialect()
    pattern: str | None = None
    multiline: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """The columns that are read from the files, with their types."""
        return {
            name: data_type
            for name, data_type in self.schema.items()
            if name not in _ADDED_COLUMNS
        }

    @property
    def required_columns(self) -> list[str]:
        """The columns that every file must have, in byte order."""
        return sorted(self.columns.keys() - _OPTIONAL_COLUMNS)

    def decode(self, lines: DataFrame) -> DataFrame:
        """Decode `line_text`, setting `raw_hex` for lines that contain invalid bytes."""
        return with_decoded_text(lines, decode(col("line_text"), self.dialect.encoding))


Layout = Mapping[str, FileKind]

# The formats in which the providers deliver the nine sources.
STANDARD_LAYOUT: Layout = {
    "taxref": FileKind(SCHEMAS["taxref"], Dialect("\t")),
    "bdc": FileKind(SCHEMAS["bdc"], Dialect(",", undouble_quotes=True)),
    "dep": FileKind(SCHEMAS["dep"], Dialect(missing=("", "NA"))),
    "lrn_n": FileKind(SCHEMAS["lrn_birds"]),
    "lrn_h": FileKind(SCHEMAS["lrn_birds"]),
    "lrn_p": FileKind(SCHEMAS["lrn_birds"]),
    "lrr_aura": FileKind(SCHEMAS["lrr_aura"]),
    "lrr_aura_birds": FileKind(SCHEMAS["lrr_aura_birds"]),
    "lrr_paca_birds": FileKind(
        SCHEMAS["lrr_paca_birds"], Dialect(trim=False, undouble_quotes=True)
    ),
}


class Delivery:
    """Decoded `lines`, with the columns file_kind, file_name, line_no, line_text and raw_hex.

    Any additional columns are passed through to the parsed records.
    """

    def __init__(self, lines: DataFrame, layout: Layout = STANDARD_LAYOUT):
        self.lines = lines
        self.layout = layout
        self._place = lines.drop("file_kind", "line_text", "raw_hex").columns
        column_names = self._per_delimiter(
            lambda dialect: dialect.column_names(col("line_text"))
        )
        headers = lines.filter("line_no = 1").select(
            *FILE_KEY, column_names.alias("names")
        )
        size_expr = expr(
            "coalesce(sum(octet_length(concat_ws(',', file_name, names))), 0)"
        )
        self.headers, self._header_bytes = materialize_and_measure(
            headers, "headers", size_expr
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_dir: str,
        kinds: Iterable[str] | None = None,
        layout: Layout = STANDARD_LAYOUT,
    ) -> Delivery:
        """Load the delivery in `input_dir`, optionally restricted to the given file `kinds`.

        The directory contains either the raw text files or the `delivery_lines` archive table.
        """
        folder = HadoopDirectory(spark, input_dir)
        if folder.has(f"{LINES_TABLE}.parquet") or Dataset(spark, input_dir).has(
            LINES_TABLE
        ):
            archive_df = read_table(spark, input_dir, LINES_TABLE)
            lines = with_decoded_text(archive_df, decode(col("line_text"), UTF_8))
            return cls(
                lines.filter(col("file_kind").isin(*kinds)) if kinds else lines, layout
            )
        kinds = resolve_file_kinds(folder, layout, kinds)
        lines_by_kind = {
            kind: _read_files(folder, kind, layout[kind]) for kind in kinds
        }
        return cls(union_with_source(lines_by_kind, "file_kind"), layout)

    def data_lines(self, **header_exprs: Column) -> DataFrame:
        """Return the non-header lines with their header's `names`, their `fields` and `fault`.

        `fault` is null for a valid line. `header_exprs` adds columns computed once per header.
        """
        fields = self._per_delimiter(lambda dialect: dialect.fields(col("line_text")))
        # Exploding a one-element array stops Catalyst from inlining the split into every check.
        data_df = self.lines.filter("line_no > 1").withColumn(
            "fields", explode(array(fields))
        )
        rejection_reason = first_failure(
            {
                BAD_ENCODING: col("raw_hex").isNull(),
                EMPTY_LINE: col("line_text") != "",
                BAD_QUOTING: col("fields").isNotNull(),
                WRONG_FIELD_COUNT: array_size("fields") == array_size("names"),
            }
        )
        return self.with_header(data_df, **header_exprs).withColumn(
            "fault", rejection_reason
        )

    def with_header(self, lines: DataFrame, **header_exprs: Column) -> DataFrame:
        """Join lines to their header's `names` and to `header_exprs`, computed once per header."""
        headers = self.headers.withColumns(header_exprs)
        if self._header_bytes <= HEADER_BROADCAST_BYTES:
            return lines.join(broadcast(headers), list(FILE_KEY), "left")
        return skew_aware_join(lines, headers, FILE_KEY, counted_in=self.lines)

    @cached_property
    def parsed(self) -> DataFrame:
        """The data lines, parsed once and materialized, with a raw field for every known column.

        Duplicate header names resolve to the first occurrence, and columns missing from a file are
        null. Only lines with a `fault` keep their `line_text`.
        """
        return self._parse(
            {name for kind in self.layout.values() for name in kind.columns}
        )

    def unsound_lines(self) -> DataFrame:
        """Return the malformed lines with their rejection `reason`."""
        return select_malformed_lines(self.parsed)

    def records(self, kind: str, columns: Collection[str]) -> DataFrame:
        """Return one row per valid line of `kind`: file_name, line_no and `columns` as strings.

        Requesting a column that is not in the layout re-parses the lines.
        """
        lines = (
            self.parsed
            if set(columns) <= set(self.parsed.columns)
            else self._parse(columns)
        )
        dialect = self.layout[kind].dialect
        values = (dialect.value(col(name)).alias(name) for name in columns)
        valid_lines = lines.filter((col("file_kind") == kind) & col("fault").isNull())
        return valid_lines.select(*self._place, *values)

    def _parse(self, columns: Iterable[str]) -> DataFrame:
        names = sorted(columns)
        field_indices = {
            f"_{n}": expr(f"int(array_position(names, '{n}')) - 1") for n in names
        }
        lines = self.data_lines(**field_indices).selectExpr(
            "file_kind",
            *self._place,
            "fault",
            "raw_hex",
            "if(fault IS NULL, NULL, line_text) AS line_text",
            *(f"get(fields, _{name}) AS {name}" for name in names),
        )
        return materialize(lines, "parsed")

    def _per_delimiter(self, build_expr: Callable[[Dialect], Column]) -> Column:
        """Apply `build_expr` with each line's delimiter; unknown kinds use the default."""
        default = Dialect()
        result = build_expr(default)
        for name, kind in self.layout.items():
            if kind.dialect.delimiter != default.delimiter:
                matches_kind = col("file_kind") == name
                result = when(matches_kind, build_expr(kind.dialect)).otherwise(result)
        return result


def select_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed data lines as a quarantine table with the rejection `reason`."""
    position_cols = [name for name in ("line_no", "last_line") if name in lines.columns]
    malformed_lines = lines.filter("fault IS NOT NULL")
    return malformed_lines.selectExpr(
        *FILE_KEY, *position_cols, "fault AS reason", "line_text", "raw_hex"
    )


def resolve_file_kinds(
    folder: HadoopDirectory,
    layout: Layout,
    requested_kinds: Iterable[str] | None = None,
) -> list[str]:
    """Return `requested_kinds`, defaulting to all kinds in `folder`. Raise if there are none."""
    if not folder.shows_accented_names():
        raise RuntimeError(
            "files with accented names would be skipped; set LC_ALL=C.UTF-8"
        )
    kinds = list(
        requested_kinds
        or (kind for kind in layout if layout[kind].pattern or folder.has(kind))
    )
    if not kinds:
        raise FileNotFoundError(f"{folder.path} holds no delivery")
    return kinds


def values_by_file_kind(
    layout: Layout,
    get_values: Callable[[FileKind], Sequence[str]],
    default: Sequence[str],
) -> Column:
    """Return the string array for each row's `file_kind`, or `default` for unknown kinds."""
    branches = (
        when(col("file_kind") == name, constant_array(get_values(kind), "string"))
        for name, kind in layout.items()
    )
    return coalesce(*branches, constant_array(default, "string"))


def _read_files(folder: HadoopDirectory, name: str, kind: FileKind) -> DataFrame:
    lines = (read_ended_lines if kind.multiline else read_lines)(
        folder, kind.pattern or name
    )
    if lines.isEmpty():
        raise FileNotFoundError(f"{folder.path} holds no {name} file with any content")
    if kind.multiline:
        lines = join_quoted_lines(lines, kind.dialect).drop("last_line")
    return kind.decode(lines)
