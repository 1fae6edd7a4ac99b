"""Compute per-line prefix counts for text files without shuffling the line text.

Files are split into blocks by line number. Each block is summarized by a few counts and, only if
it has flagged lines, a bitmap index of them. A line's position is then derived from the counts of
the preceding blocks and a single bitmap entry.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, shiftright, zeroifnull

from taxaledger.functions.logic import holds
from taxaledger.operators.joins import shuffle_join
from taxaledger.operators.scans import count_up_to_sql
from taxaledger.workspace import materialize_and_measure

# A block spans 2**16 line numbers.
BLOCK_BITS = 16

# Broadcast threshold for block summaries: enough for half a billion lines if every block has flagged
# lines, and 100x that if few do. Larger summaries use an evenly distributed shuffle join.
SUMMARY_BROADCAST_BYTES = 128 << 20

IS_INDEXED = "_listed"
INDEXED_COUNT = "_passed"

_BLOCK_KEY = ["file_name", "_line_block"]
_SUMMARY_BYTES = 100
# The low 32 bits of a bitmap entry flag one line each; the high bits count all earlier set bits.
_LINES_PER_ENTRY = 32


def group_by_block(lines: DataFrame) -> GroupedData:
    """Group rows by block. Requires `file_name` and `line_no` columns."""
    return _with_block(lines).groupBy(*_BLOCK_KEY)


def join_block_summaries(
    lines: DataFrame, summaries: DataFrame, *count_cols: str
) -> DataFrame:
    """Join each line to its block's row in `summaries`, an aggregate of `group_by_block`.

    Each of `count_cols` is replaced by its sum over all preceding blocks, including those of
    earlier files. `IS_INDEXED`, a sorted array of line numbers, is replaced by whether it contains
    the line. `INDEXED_COUNT` is the number of array entries up to and including the line.
    """
    indexed = summaries.withColumn(IS_INDEXED, _build_bitmap())
    row_bytes = expr(
        f"octet_length(string(file_name)) + 8 * zeroifnull(array_size({IS_INDEXED}))"
    )
    stored, total_bytes = materialize_and_measure(
        indexed, "line-blocks", F.sum(row_bytes + _SUMMARY_BYTES)
    )

    preceding = Window.orderBy(*_BLOCK_KEY).rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {name: zeroifnull(F.sum(name).over(preceding)) for name in count_cols}
    result = _with_block(lines)
    if (total_bytes or 0) <= SUMMARY_BROADCAST_BYTES:
        result = result.join(
            broadcast(stored.coalesce(1).withColumns(prefix_sums)), _BLOCK_KEY, "left"
        )
    else:
        for side in (
            stored.select(*_BLOCK_KEY, *count_cols).withColumns(prefix_sums),
            stored.drop(*count_cols),
        ):
            result = shuffle_join(result, side, _BLOCK_KEY)

    offset = f"(line_no & {(1 << BLOCK_BITS) - 1})"
    entry = f"get({IS_INDEXED}, int({offset} DIV {_LINES_PER_ENTRY}))"
    bit = f"int({offset} % {_LINES_PER_ENTRY})"
    indexed_count = (
        f"({entry} >> {_LINES_PER_ENTRY}) + bit_count({entry} & ((2L << {bit}) - 1))"
    )
    is_indexed = holds(expr(f"getbit({entry}, {bit}) = 1"))
    return result.withColumns(
        {INDEXED_COUNT: zeroifnull(expr(indexed_count)), IS_INDEXED: is_indexed}
    )


def _with_block(lines: DataFrame) -> DataFrame:
    return lines.withColumn(_BLOCK_KEY[1], shiftright("line_no", BLOCK_BITS))


def _build_bitmap() -> Column:
    """Build the bitmap entries for the block's `IS_INDEXED` lines, or null if there are none."""
    block_size = 1 << BLOCK_BITS
    block_start = f"shiftleft({_BLOCK_KEY[1]}, {BLOCK_BITS})"
    entry_ends = f"sequence({block_start} - 1, {block_start} + {block_size + _LINES_PER_ENTRY - 2}, {_LINES_PER_ENTRY})"
    prefix_counts = f"transform({entry_ends}, line -> {count_up_to_sql(IS_INDEXED, 'line', block_size)})"
    entry = (
        f"aggregate(slice({IS_INDEXED}, low + 1, high - low), shiftleft(bigint(low), {_LINES_PER_ENTRY}),"
        f" (bits, line) -> bits | shiftleft(1L, int((line - {block_start}) % {_LINES_PER_ENTRY})))"
    )
    bounds = "slice(n, 1, size(n) - 1), slice(n, 2, size(n))"
    entries = f"transform(array({prefix_counts}), n -> zip_with({bounds}, (low, high) -> {entry}))[0]"
    return expr(f"if(size({IS_INDEXED}) > 0, {entries}, NULL)")
