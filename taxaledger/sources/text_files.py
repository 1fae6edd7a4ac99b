"""Read text files in parallel while preserving line numbers.

A large file is read in many splits. A line's number is its position in its split plus the line count
of the preceding splits, so its text is materialized once and need not be shuffled. `line_text` holds
the raw, unvalidated bytes; the `encodings` module decodes them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    rtrim,
    split,
    struct,
    substr,
    url_decode,
    when,
)

from taxaledger.folders import HadoopDirectory
from taxaledger.operators.joins import size_aware_left_join
from taxaledger.operators.line_blocks import group_by_block, join_block_summaries
from taxaledger.operators.numbering import add_global_line_numbers
from taxaledger.sources.delimited import BYTE_ORDER_MARK
from taxaledger.sources.encodings import to_byte_string, from_byte_string
from taxaledger.sources.quoting import (
    BOUNDARY_COUNT,
    boundary_aggregates,
    has_odd_quotes,
    reassemble_records,
)
from taxaledger.workspace import materialize

# Broadcast threshold for tables with one small row per split or file (roughly a million rows).
SPLIT_BROADCAST_BYTES = 128 << 20


def read_lines(folder: HadoopDirectory, pattern: str) -> DataFrame:
    """Read the files that match a glob as file_name, line_no (1-based) and line_text.

    `file_name` is relative to `folder`. CRLF, CR and LF are all treated as line endings.
    """
    return _assign_line_numbers(_scan_text(folder, pattern).drop("file_size"))


def read_ended_lines(
    folder: HadoopDirectory, pattern: str, as_one: bool = False
) -> DataFrame:
    """Like `read_lines`, but include each line's `ending`. CR-only files are not supported.

    `as_one` concatenates the files in name order into one logical file named after the folder.
    """
    lines = _scan_with_line_endings(folder, pattern)
    if as_one:
        single_file_cols = {
            "split": struct("file_name", "split"),
            "file_name": lit(folder.path),
        }
        lines = lines.withColumns(single_file_cols)
    return _assign_line_numbers(lines)


def read_exact_lines(folder: HadoopDirectory, pattern: str) -> DataFrame:
    """Like `read_lines`, but preserve every byte of uncompressed files except LF or CRLF endings.

    Hadoop silently strips the byte-order mark (BOM). It is restored when a file is three bytes
    longer than its lines, or two if the last line is unterminated.
    """
    lines = _assign_line_numbers(_scan_text(folder, pattern, "\n"))
    text = col("line_text")
    missing_bytes = F.max("file_size") - F.sum(octet_length(text) + 1)
    bom_files = (
        lines.groupBy("file_name")
        .agg(missing_bytes.isin(2, 3).alias("marked"))
        .filter("marked")
    )
    bom_lines = bom_files.withColumn("line_no", lit(1).cast("bigint"))
    restored_text = concat(
        when(col("marked"), BYTE_ORDER_MARK).otherwise(""), _strip_trailing_cr(text)
    )
    joined_df = size_aware_left_join(
        lines, bom_lines, ["file_name", "line_no"], SPLIT_BROADCAST_BYTES
    )
    return joined_df.select("file_name", "line_no", restored_text.alias("line_text"))


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one logical file, returning `record_text`, `first_line` and `last_line`.

    Assumes valid quoting: lines with an odd quote count open and close multiline records, and only
    those records are reassembled. For delivered text, see `quoting.join_quoted_lines`.
    """
    raw_lines = _scan_with_line_endings(HadoopDirectory(spark, path), "").withColumns(
        {
            "file_name": struct("file_name", "split"),
            "line_no": monotonically_increasing_id(),
        }
    )
    # Treat each split as a separate file until the global line numbers are known.
    lines = materialize(
        raw_lines.withColumn("odd", has_odd_quotes(col("line_text"))), "lines"
    )
    offset_aggs = count("*").alias("above"), F.min("line_no").alias("lowest")
    block_summaries = group_by_block(lines).agg(
        *boundary_aggregates(col("odd")), *offset_aggs
    )
    indexed_lines = join_block_summaries(
        lines, block_summaries, BOUNDARY_COUNT, "above"
    )
    records = reassemble_records(indexed_lines, expr("above + line_no - lowest + 1"))
    return records.selectExpr(
        "line_no AS first_line", "last_line", "line_text AS record_text"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Like `split_records`, but with a 1-based `record_no` as the first column."""
    records = split_records(spark, path)
    keyed_df = records.withColumns({"file_name": lit(""), "line_no": col("first_line")})
    return add_global_line_numbers(keyed_df, "record_no").select(
        "record_no", *records.columns
    )


def _scan_text(
    folder: HadoopDirectory, pattern: str, line_sep: str | None = None
) -> DataFrame:
    encoded_name = substr(col("_metadata.file_path"), lit(len(folder.uri()) + 2))
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    path = (folder / pattern).path
    return folder.spark.read.text(
        path, lineSep=line_sep, recursiveFileLookup=True
    ).select(
        when(encoded_name.contains("%"), decoded_name)
        .otherwise(encoded_name)
        .alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        "_metadata.file_size",
        col("value").alias("line_text"),
    )


def _scan_with_line_endings(folder: HadoopDirectory, pattern: str) -> DataFrame:
    """Scan with LF as the line separator to preserve CRs, then split on bare CRs."""
    text = col("line_text")
    segment = col("piece")
    has_bare_cr = col("is_cut")
    ending = when(text.endswith("\r"), "\r\n").otherwise("\n")
    # Append LF as a sentinel for the last segment; it cannot occur in any other.
    segments = split(concat(to_byte_string(text), lit("\n")), "\r")
    return (
        _scan_text(folder, pattern, "\n")
        .withColumns({"ending": ending, "line_text": _strip_trailing_cr(text)})
        .withColumn("is_cut", text.contains("\r"))
        .withColumn(
            "piece", explode(when(has_bare_cr, segments).otherwise(array(text)))
        )
        .select(
            "file_name",
            "split",
            when(has_bare_cr, from_byte_string(rtrim(segment, lit("\n")))).otherwise(
                segment
            ),
            when(has_bare_cr & ~segment.endswith("\n"), "\r").otherwise(col("ending")),
        )
        .toDF("file_name", "split", "line_text", "ending")
    )


def _assign_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Materialize lines and add `line_no`. They must still be in read order within each `split`."""
    split_keys = ["file_name", "split"]
    lines = materialize(
        raw_lines.withColumn("id", monotonically_increasing_id()), "lines"
    )
    cumulative_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(*split_keys, (cumulative_count - col("last_id")).alias("shift"))
    )
    return size_aware_left_join(
        lines, offsets, split_keys, SPLIT_BROADCAST_BYTES
    ).selectExpr(
        "file_name", "id + shift AS line_no", *raw_lines.drop(*split_keys).columns
    )


def _strip_trailing_cr(raw: Column) -> Column:
    """Remove one trailing CR, leaving all other bytes intact."""
    stripped = raw.cast("binary").substr(lit(1), octet_length(raw) - 1).cast("string")
    return when(raw.endswith("\r"), stripped).otherwise(raw)
