"""Split cells that are too long for a single value into numbered, fixed-length parts.

The full cell is never materialized. Each value's offset in its cell comes from a running sum of the
preceding lengths, and the value is split wherever it crosses a part boundary. A task therefore
processes one block of a cell's values or a single part, regardless of the cell's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    expr,
    inline,
    lit,
    struct,
    when,
)

from taxaledger.functions.aggregates import collect_ordered_list
from taxaledger.functions.logic import any_of
from taxaledger.functions.text import as_column, format_null
from taxaledger.operators.cells import CellSpec
from taxaledger.operators.frames import union_tables, order_keys_by_selectivity
from taxaledger.operators.scans import running_sums
from taxaledger.workspace import materialize

PART_LENGTH = 1_000


def build_cell_pieces(
    df: DataFrame, keys: Sequence[str], cells: Sequence[CellSpec]
) -> DataFrame:
    """Return one row per value that `cells.aggregate_cells` would list.

    Besides `keys`, `column_name` and `ord`, each row has `text`, the value prefixed with its
    separator, and `lead`, the separator length, used to strip it from a cell's first value.
    """

    def build_entry(cell: CellSpec) -> Column:
        metadata = lit(cell.name).alias("column_name"), lit(cell.separator).alias(
            "separator"
        )
        return when(cell.where, struct(*metadata, as_column(cell.value).alias("value")))

    def unpivot_values(distinct: bool) -> DataFrame:
        selected_cells = [cell for cell in cells if cell.distinct == distinct]
        filtered = df.filter(any_of(cell.where for cell in selected_cells))
        entries = filtered.select(
            *keys, "ord", inline(array(*map(build_entry, selected_cells)))
        )
        entries = entries.dropna(subset="column_name")
        if not distinct:
            return entries
        return entries.groupBy(*entries.drop("ord").columns).agg(
            F.min("ord").alias("ord")
        )

    return union_tables(map(unpivot_values, {cell.distinct for cell in cells})).select(
        *keys,
        "column_name",
        "ord",
        concat("separator", format_null("value")).alias("text"),
        F.length("separator").alias("lead"),
    )


def split_into_parts(pieces: DataFrame, length: int = PART_LENGTH) -> DataFrame:
    """Regroup cell pieces into parts, each with a 1-based `part_no` and a `part_text`.

    All columns except `ord`, `text` and `lead` form the cell key. Each part has `length` code
    points, though the last may be shorter. An empty cell produces no parts.
    """
    keys = pieces.drop("ord", "text", "lead").columns
    with_lengths = materialize(pieces.withColumn("stop", F.length("text")), "pieces")
    start = "stop - length(text) - lead"
    with_offsets = running_sums(with_lengths, keys, "ord", "stop").selectExpr(
        *keys,
        f"greatest({start}, 0) AS start",
        f"substr(text, int(1 - least({start}, 0))) AS text",
    )
    capacity = f"int({length} - start % {length})"
    overflow = (
        f"regexp_extract_all(substr(text, {capacity} + 1), '(?s).{{1,{length}}}', 0)"
    )
    chunks = f"if(length(text) <= {capacity}, array(text), concat(array(left(text, {capacity})), {overflow}))"
    return (
        with_offsets.filter("text != ''")
        .selectExpr(*keys, "start", f"posexplode({chunks}) AS (step, cut)")
        .groupBy(
            *order_keys_by_selectivity(keys),
            expr(f"start DIV {length} + step + 1").alias("part_no"),
        )
        .agg(array_join(collect_ordered_list("cut", "start"), "").alias("part_text"))
        .select(*keys, "part_no", "part_text")
    )
