"""Assign global row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from taxaledger.functions.constants import constant_array
from taxaledger.operators.line_blocks import (
    IS_INDEXED,
    INDEXED_COUNT,
    group_by_block,
    join_block_summaries,
)
from taxaledger.workspace import materialize

SEGMENT = "_segment"
_POSITION = "_place"

# monotonically_increasing_id keeps a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1


def sort_into_segments(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into sorted, evenly sized segments, numbered in the `SEGMENT` column.

    Spark samples the range boundaries, so the result is materialized to give downstream readers
    and retried tasks the same segments.
    """
    position_cols = {
        SEGMENT: spark_partition_id(),
        _POSITION: monotonically_increasing_id().bitwiseAND(_INDEX_MASK) + 1,
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumns(position_cols), "sorted")


def global_row_number(df: DataFrame, segment_col: str, position_col: str) -> Column:
    """Compute the global row number from a 0-based segment and a 1-based position within it.

    Segments map to shuffle partitions, so the collected sizes stay small regardless of row count.
    """
    sizes = dict(df.groupBy(segment_col).agg(F.max(position_col)).collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return constant_array(offsets, "bigint")[col(segment_col)] + col(position_col)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend `output_col` with consecutive 1-based row numbers, ordered by `order_by`."""
    segments = sort_into_segments(df, order_by)
    return segments.select(
        global_row_number(segments, SEGMENT, _POSITION).alias(output_col), *df.columns
    )


def add_global_line_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend `output_col` with consecutive 1-based numbers, ordered by `file_name` and `line_no`.

    `df` should be materialized. A row's number is derived from its line number minus the missing
    lines before it. Only line numbers are shuffled to find those gaps.
    """
    line_no = col("line_no")
    first_line = F.min("line_no")
    missing = array_except(sequence(first_line, F.max(line_no)), collect_list(line_no))
    aggregates = (
        count("*").alias("_above"),
        first_line.alias("_first"),
        missing.alias(IS_INDEXED),
    )
    joined = join_block_summaries(df, group_by_block(df).agg(*aggregates), "_above")
    row_number = col("_above") + (line_no - col("_first")) - col(INDEXED_COUNT) + 1
    return joined.select(row_number.alias(output_col), *df.columns)
