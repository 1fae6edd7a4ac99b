"""Reassemble multiline records in delimited text, tolerating malformed quoting.

A sequential parser would take the shortest range of lines with an even number of quotes. If that
is one correctly quoted record with the header's field count, it would continue after it. If not,
it would reject the first line and resume at the next, so a stray quote invalidates only its line.

This module finds the same records for all blocks of lines in parallel. The quoting state machine
runs over each line from both initial states: outside and inside quotes. Its results are counts that
add up across lines and blocks, so a range is validated from the difference of two running sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    octet_length,
    replace,
    shiftright,
    sort_array,
    when,
    zeroifnull,
)

from taxaledger.functions.aggregates import collect_ordered_list
from taxaledger.functions.logic import holds
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import shuffle_join
from taxaledger.operators.line_blocks import (
    IS_INDEXED,
    INDEXED_COUNT,
    group_by_block,
    join_block_summaries,
)
from taxaledger.operators.scans import running_maxima, running_sums
from taxaledger.session import partitions_for
from taxaledger.sources.delimited import Dialect
from taxaledger.workspace import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Column that counts *boundaries*: the first and last lines of multiline records.
BOUNDARY_COUNT = "_bounds"

# Target uncompressed bytes per reassembly task, and the estimated overhead per line.
BYTES_PER_TASK = 48 << 20
_LINE_BYTES = 200


def join_quoted_lines(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Concatenate the lines of each valid multiline record, preserving embedded line endings.

    Takes materialized lines with `file_name`, `line_no`, `line_text` and `ending`, and returns rows
    spanning `line_no` to `last_line`. Every other line, malformed or not, remains a separate row.
    """
    boundaries = _find_multiline_ranges(lines, dialect).selectExpr(
        "file_name", "explode(array(line_no, last_line)) AS line_no", "true AS is_bound"
    )
    boundary_flags = union_tables([lines.select("file_name", "line_no"), boundaries])
    block_summaries = group_by_block(boundary_flags).agg(
        *boundary_aggregates(col("is_bound"))
    )
    return reassemble_records(
        join_block_summaries(lines, block_summaries, BOUNDARY_COUNT), col("line_no")
    )


def has_odd_quotes(text: Column) -> Column:
    """Check whether a line has an odd number of quotes, which toggles the quoting state."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def boundary_aggregates(is_boundary: Column) -> list[Column]:
    """Return the per-block aggregates required by `reassemble_records`."""
    boundary_line_nos = sort_array(collect_list(when(is_boundary, col("line_no"))))
    return [
        count_if(is_boundary).alias(BOUNDARY_COUNT),
        boundary_line_nos.alias(IS_INDEXED),
    ]


def reassemble_records(indexed_lines: DataFrame, line_no: Column) -> DataFrame:
    """Concatenate lines from each opening boundary to its closing one, shuffling only those."""
    boundary_count = col(BOUNDARY_COUNT) + col(INDEXED_COUNT)
    is_continued = boundary_count % 2 == 1
    is_boundary = col(IS_INDEXED)
    text = when(is_continued, concat("line_text", "ending")).otherwise(col("line_text"))
    lines = indexed_lines.select(
        "file_name",
        line_no.alias("line_no"),
        line_no.alias("last_line"),
        text.alias("line_text"),
        when(is_continued | is_boundary, shiftright(boundary_count + 1, 1)).alias(
            "run"
        ),
    )
    size_expr = zeroifnull(F.sum(octet_length("line_text") + _LINE_BYTES))
    multiline_df, total_bytes = materialize_and_measure(
        lines.filter("run IS NOT NULL"), "run-lines", size_expr
    )
    num_partitions = partitions_for(lines.sparkSession, total_bytes, BYTES_PER_TASK)
    lines_by_record = multiline_df.repartition(num_partitions, "run").groupBy("run")
    reassembled_df = lines_by_record.agg(
        F.min("file_name").alias("file_name"),
        F.min("line_no").alias("line_no"),
        F.max("last_line").alias("last_line"),
        array_join(collect_ordered_list("line_text", "line_no"), "").alias("line_text"),
    )
    return lines.filter("run IS NULL").unionByName(reassembled_df).drop("run")


def _find_multiline_ranges(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return the `line_no` and `last_line` of each multiline record.

    A candidate range extends from one line with an odd quote count to the next. A line that closes
    a record cannot open one, so of consecutive valid candidates only the first, third, etc. are kept.
    """
    transitions = materialize(_steps(lines, dialect), "quoted-lines")
    cumulative_df = running_sums(
        transitions, ["file_name"], "line_no", "turn", "delimiters", "illegal", "width"
    )
    odd_quote_lines, line_count = materialize_and_count(
        cumulative_df.filter("odd"), "odd-lines"
    )
    closing_lines = odd_quote_lines.selectExpr(
        "file_name", "turn - 1 AS turn", "struct(line_no, delimiters, illegal) AS last"
    )
    num_partitions = partitions_for(lines.sparkSession, 2 * line_count)
    join_inputs = (
        df.repartition(num_partitions, "file_name", "turn")
        for df in (odd_quote_lines, closing_lines)
    )
    is_valid = expr(
        "last.illegal = illegal AND opening + last.delimiters - delimiters = width"
    )
    candidates = shuffle_join(*join_inputs, ["file_name", "turn"], "inner").select(
        "file_name",
        "turn",
        "line_no",
        col("last.line_no").alias("last_line"),
        when(holds(is_valid), 0).otherwise(col("turn")).alias("last_unsound"),
    )
    with_last_invalid = running_maxima(
        materialize(candidates, "runs"), ["file_name"], "turn", "last_unsound"
    )
    return with_last_invalid.filter("(turn - last_unsound) % 2 = 1")


def _steps(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Compute state transitions for data lines with quotes; other lines cannot change the state.

    Starting outside quotes, `opening` counts the fields begun on an `odd` line, and is null if a
    quote is misplaced. Starting inside quotes, `delimiters` counts the field separators and
    `illegal` flags malformed quoting. The header contributes only its field count, `width`.
    """
    text = col("line_text")
    quote = lit('"')
    is_odd = col("odd")
    is_header = col("line_no") == 1

    def count_fields(*parts: Column) -> Column:
        return array_size(dialect.fields(concat(*parts)))

    return (
        lines.filter(is_header | text.contains(quote))
        .withColumn("odd", has_odd_quotes(text) & ~is_header)
        .select(
            "file_name",
            "line_no",
            is_odd,
            is_odd.cast("int").alias("turn"),
            when(is_odd, count_fields(text, quote)).alias("opening"),
            (count_fields(quote, text, when(is_odd, "").otherwise(quote)) - 1).alias(
                "delimiters"
            ),
            when(is_header, array_size(dialect.column_names(text))).alias("width"),
        )
        .withColumn("illegal", col("delimiters").isNull().cast("int"))
    )
