"""Preprocessing jobs for raw delivery files: multiline record parsing and Unicode transcoding."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from taxaledger.folders import HadoopDirectory
from taxaledger.functions.numbers import parse_signed_integer
from taxaledger.operators.frames import union_with_source
from taxaledger.operators.numbering import add_global_line_numbers
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.delivery import (
    LINES_TABLE,
    STANDARD_LAYOUT,
    Delivery,
    Layout,
    resolve_file_kinds,
)
from taxaledger.sources.encodings import UTF_8, decode, with_decoded_text
from taxaledger.sources.quoting import join_quoted_lines
from taxaledger.sources.text_files import read_ended_lines, read_exact_lines
from taxaledger.workspace import run_concurrently

REGISTER_QUARANTINE = "bdc_quarantine"
ENCODING_QUARANTINE = "encoding_quarantine"


def stage_multiline_register(
    path: str, dataset: Dataset, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Stage a register with multiline quoted remarks, preserving the original line breaks.

    The files under `path` are concatenated in name order and share one header. In addition to its
    usual columns, the `bdc` table gets each record's `first_line` and `last_line` in that input.
    A line that does not start a valid record is written to `bdc_quarantine` on its own, with the
    reason, and parsing resumes at the next line.
    """
    file_spec = layout["bdc"]
    lines_df = read_ended_lines(HadoopDirectory(dataset.spark, path), "", as_one=True)
    assembled_df = join_quoted_lines(lines_df, file_spec.dialect).withColumn(
        "file_kind", lit("bdc")
    )
    delivery = Delivery(file_spec.decode(assembled_df), {"bdc": file_spec})
    dataset.replace(REGISTER_QUARANTINE, delivery.unsound_lines())
    records_df = delivery.records("bdc", file_spec.columns).withColumn(
        "cd_ref", parse_signed_integer("cd_ref")
    )
    numbered_df = add_global_line_numbers(records_df, "ord").drop("file_name")
    return dataset.replace(
        "bdc", numbered_df.withColumnRenamed("line_no", "first_line")
    )


def recover_register(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Stage a register with multiline remarks and stray quotes, and report each line's outcome.

    Every line after the header belongs to exactly one returned row, whose `outcome` is 'record'
    or 'quarantined'. A quarantined line has its `raw_text` but no parsed fields.
    """
    dataset = Dataset(spark, output_dir)
    records_df = stage_multiline_register(input_dir, dataset, layout).drop("ord")
    quarantined_df = dataset.read(REGISTER_QUARANTINE).selectExpr(
        "line_no AS first_line", "last_line", "line_text AS raw_text"
    )
    outcomes_df = union_with_source(
        {"record": records_df, "quarantined": quarantined_df}, "outcome"
    )
    return outcomes_df.select(
        "first_line", "last_line", "outcome", *layout["bdc"].columns, "raw_text"
    )


def transcode_lines(
    lines_df: DataFrame,
    dataset: Dataset,
    encodings: Mapping[str, str],
    default_encoding: str = UTF_8,
) -> DataFrame:
    """Decode raw lines using the encoding of their `file_kind` and return each line's outcome.

    Decoded lines are written to `delivery_lines`, so the ingest and release jobs can read the
    dataset directory as a delivery. Invalid lines go to `encoding_quarantine` with their raw bytes.
    """
    raw_line = col("line_text")
    declared_encoding = col("declared_encoding")
    encoding_cases = (
        when(col("file_kind") == kind, name) for kind, name in encodings.items()
    )
    annotated_df = lines_df.withColumns(
        {
            "declared_encoding": coalesce(*encoding_cases, lit(default_encoding)),
            "byte_count": octet_length(raw_line).cast("bigint"),
        }
    )
    encoding_names = sorted({default_encoding, *encodings.values()})
    text = coalesce(
        *(
            when(declared_encoding == name, decode(raw_line, name))
            for name in encoding_names
        )
    )
    transcoded_df = with_decoded_text(annotated_df, text)
    is_valid = col("line_text").isNotNull()
    decoded_df, quarantined_df = run_concurrently(
        dataset.spark,
        partial(
            dataset.replace, LINES_TABLE, transcoded_df.filter(is_valid).drop("raw_hex")
        ),
        partial(
            dataset.replace,
            ENCODING_QUARANTINE,
            transcoded_df.filter(~is_valid).drop("line_text"),
        ),
    )
    return union_with_source(
        {"decoded": decoded_df, "quarantined": quarantined_df}, "outcome"
    ).select(
        "file_kind",
        "file_name",
        col("line_no").alias("position"),
        declared_encoding,
        "byte_count",
        "outcome",
        "line_text",
        "raw_hex",
    )


def transcode_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Convert a delivery to Unicode, quarantining lines invalid in their declared encoding."""
    directory = HadoopDirectory(spark, input_dir)
    file_kinds = resolve_file_kinds(directory, layout)
    lines_by_kind = {
        kind: read_exact_lines(directory, layout[kind].pattern or kind)
        for kind in file_kinds
    }
    encodings = {kind: layout[kind].dialect.encoding for kind in file_kinds}
    return transcode_lines(
        union_with_source(lines_by_kind, "file_kind"),
        Dataset(spark, output_dir),
        encodings,
    )
