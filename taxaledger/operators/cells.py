"""Aggregate source rows into text cells that list their values in source order.

A published cell such as 'LC, VU' depends on the order of its rows in the source file, given by
the `ord` column, and the data can be heavily skewed towards one taxon. Cells are therefore built
in stages, each a single aggregation regardless of the number of cells:

1. Pre-aggregate rows into fragments. A distinct cell gets one fragment per distinct value,
   mostly before the shuffle. Any other cell gets one per block of consecutive source positions.
2. Combine distinct remarks by block as well, since there can be as many of them as rows.
3. Concatenate the fragments of each key in order.

No task collects all rows of a key: the final stage receives the output text in a few fragments.

Most keys have only a row or two and do not benefit from staging. When the hot taxa are known,
only they use the multi-stage path, and all other keys use a single aggregation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from taxaledger.functions.aggregates import collect_ordered_list
from taxaledger.functions.constants import constant_array
from taxaledger.functions.logic import any_of, holds
from taxaledger.functions.text import as_column, is_present, format_null
from taxaledger.operators.frames import order_keys_by_selectivity
from taxaledger.vocabulary import MISSING, YES

# A block spans 2**16 source positions, which bounds the number of rows per fragment.
BLOCK_BITS = 16

# Maximum number of tasks that collect the values of one key's sorted list.
LIST_SALT_BUCKETS = 256

_SHARED_LANE = -1


@dataclass(frozen=True, eq=False)
class CellSpec:
    """An output column that lists `value` for the rows that satisfy `where`.

    With `distinct`, only the first occurrence of each value is listed. Null is rendered as 'NA'
    but deduplicated separately from the code 'NA'. `free_text` marks values that do not come from
    a fixed vocabulary.
    """

    name: str
    value: Column | str
    where: Column
    separator: str = ", "
    distinct: bool = False
    free_text: bool = False


def codes(
    name: str, where: Column, separator: str = ", ", distinct: bool = False
) -> CellSpec:
    """Define a cell that lists the codes of register rows, including null and empty codes."""
    return CellSpec(name, "code_statut", where, separator, distinct)


def remarks(
    name: str, where: Column, separator: str = ", ", distinct: bool = False
) -> CellSpec:
    """Define a cell that lists the non-empty remarks of register rows."""
    where &= is_present("rq_statut")
    return CellSpec(name, "rq_statut", where, separator, distinct, free_text=True)


def status_cells(
    name: str, where: Column, distinct_codes: bool = False
) -> list[CellSpec]:
    """Define the two cells of a published status: codes as `name` and remarks as `<name>_det`."""
    return [codes(name, where, distinct=distinct_codes), remarks(f"{name}_det", where)]


def flag(name: str, where: Column) -> CellSpec:
    """Define a cell that is 'Oui' if any row satisfies `where`, and null otherwise."""
    return CellSpec(name, lit(YES), where, distinct=True)


def aggregate_cells(
    rows: DataFrame,
    keys: Sequence[str],
    cells: Sequence[CellSpec],
    count_as: str | None = None,
    frequent: Sequence[int | None] | None = None,
) -> DataFrame:
    """Return one row per key that matches any cell. Cells with no matching rows are null.

    `count_as` names an extra column that counts the rows matching the first cell. If `cd_ref` is a
    key, `frequent` may list the taxa from `joins.find_hot_taxa`; this only affects performance.
    """
    return _aggregate_with_skew_split(
        rows,
        frequent,
        lambda regular_rows: _aggregate_cells_single_stage(
            regular_rows, keys, cells, count_as
        ),
        lambda hot_rows: merge_fragments(
            build_cell_fragments(hot_rows, keys, cells), keys, cells, count_as
        ),
    )


def build_cell_fragments(
    rows: DataFrame, keys: Sequence[str], cells: Sequence[CellSpec]
) -> DataFrame:
    """Pre-aggregate rows into fragments of cell text, each starting at `first_ord`.

    The `texts` struct has one field per cell, null if the fragment adds nothing to that cell.
    """
    # `lane` identifies a grouping set. Non-distinct cells are all grouped by block and share one
    # lane. Each distinct cell is grouped by its own values in a separate lane.
    lanes = {
        cell: index if cell.distinct else _SHARED_LANE
        for index, cell in enumerate(cells)
    }
    filters = {cell: cell.where & (col("lane") == lane) for cell, lane in lanes.items()}
    in_shared_lane = col("lane") == _SHARED_LANE
    distinct_values = (
        when(filters[cell], as_column(cell.value)) for cell in cells if cell.distinct
    )
    entries = (
        rows.filter(any_of(cell.where for cell in cells))
        .withColumn("lane", explode(constant_array(set(lanes.values()), "int")))
        .filter(any_of(filters.values()))
        .select(
            *keys,
            "ord",
            "lane",
            when(in_shared_lane, _block("ord")).alias("block"),
            coalesce(*distinct_values, lit(None).cast("string")).alias(
                "distinct_value"
            ),
            *(
                when(filters[cell], format_null(cell.value)).alias(cell.name)
                for cell in cells
            ),
        )
    )
    non_distinct_values = struct(*(cell.name for cell in cells if not cell.distinct))

    def build_text_sql(cell: CellSpec) -> str:
        if cell.distinct:
            return (
                f"if(lane = {lanes[cell]}, coalesce(distinct_value, '{MISSING}'), NULL)"
            )
        return _concat_pieces_sql(cell)

    fragments = entries.groupBy(
        *order_keys_by_selectivity(keys), "lane", "block", "distinct_value"
    ).agg(
        F.min("ord").alias("first_ord"),
        count(cells[0].name).alias("source_rows"),
        collect_ordered_list(non_distinct_values, "ord", in_shared_lane).alias(
            "pieces"
        ),
    )
    fragments = _with_texts(fragments, cells, build_text_sql)
    if not any(cell.distinct and cell.free_text for cell in cells):
        return fragments
    by_block = fragments.groupBy(
        *order_keys_by_selectivity(keys), _block("first_ord").alias("block")
    ).agg(
        F.min("first_ord").alias("first_ord"),
        F.sum("source_rows").alias("source_rows"),
        collect_ordered_list("texts", "first_ord").alias("pieces"),
    )
    return _with_texts(by_block, cells, _concat_pieces_sql)


def merge_fragments(
    fragments: DataFrame,
    keys: Sequence[str],
    cells: Sequence[CellSpec],
    count_as: str | None = None,
) -> DataFrame:
    """Merge the output of `build_cell_fragments` into one row per key."""
    columns = [f"{_concat_pieces_sql(cell)} AS `{cell.name}`" for cell in cells]
    if count_as:
        columns.append(f"rows AS {count_as}")
    return (
        fragments.groupBy(*order_keys_by_selectivity(keys))
        .agg(
            collect_ordered_list("texts", "first_ord").alias("pieces"),
            F.sum("source_rows").alias("rows"),
        )
        .selectExpr(*keys, *columns)
    )


def collect_sorted_lists(
    rows: DataFrame,
    keys: Sequence[str],
    lists: Mapping[str, str],
    sums: Sequence[str] = (),
    frequent: Sequence[int | None] | None = None,
) -> DataFrame:
    """Return one row per key with sorted arrays of distinct non-null values and totals of `sums`.

    `lists` maps each output array to its source column. Rows are salted by a hash of those columns
    and pre-aggregated, so the final task for a key only merges a few arrays. `frequent` restricts
    salting to the hot taxa, as in `aggregate_cells`.
    """
    salt = pmod(F.hash(*lists.values()), LIST_SALT_BUCKETS)
    partial_aggs = (collect_set(column).alias(name) for name, column in lists.items())
    final_aggs = (
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in lists
    )
    totals = [F.sum(name).alias(name) for name in sums]

    def aggregate_single_stage(df: DataFrame) -> DataFrame:
        entry = struct(*(col(column).alias(name) for name, column in lists.items()))
        aggregated = df.groupBy(*order_keys_by_selectivity(keys)).agg(
            collect_list(entry).alias("_all"), *totals
        )
        values = {
            name: array_except(col("_all")[name], array(lit(None))) for name in lists
        }
        return aggregated.select(
            *keys, *(sort_array(values[n]).alias(n) for n in lists), *sums
        )

    def aggregate_salted(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, salt)
            .agg(*partial_aggs, *totals)
            .groupBy(*keys)
            .agg(*final_aggs, *totals)
        )

    return _aggregate_with_skew_split(
        rows, frequent, aggregate_single_stage, aggregate_salted
    )


def _aggregate_with_skew_split(
    rows: DataFrame,
    frequent: Sequence[int | None] | None,
    single_stage: Callable[[DataFrame], DataFrame],
    multi_stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `multi_stage` to the `frequent` taxa (all if None) and `single_stage` to the rest."""
    if frequent is None:
        return multi_stage(rows)
    if not frequent:
        return single_stage(rows)
    taxon = col("cd_ref")
    is_hot = holds(taxon.isin(list(frequent))) | (
        taxon.isNull() & lit(None in frequent)
    )
    return single_stage(rows.filter(~is_hot)).unionByName(
        multi_stage(rows.filter(is_hot))
    )


def _aggregate_cells_single_stage(
    rows: DataFrame,
    keys: Sequence[str],
    cells: Sequence[CellSpec],
    count_as: str | None,
) -> DataFrame:
    """Compute `aggregate_cells` in a single aggregation, for keys whose rows fit in one task."""

    def build_piece(cell: CellSpec) -> Column:
        if cell.distinct:
            # Wrap in an array to distinguish a null value from both 'NA' and a non-matching row.
            return when(cell.where, array(cell.value)).otherwise(array())
        return when(cell.where, format_null(cell.value))

    def concat_pieces(cell: CellSpec) -> Column:
        if not cell.distinct:
            return expr(_concat_pieces_sql(cell))
        values = flatten(col("pieces")[cell.name])
        distinct_values = when(size(values) == 1, values).when(
            size(values) > 1, array_distinct(values)
        )
        return array_join(distinct_values, cell.separator, MISSING)

    texts = struct(*(build_piece(cell).alias(cell.name) for cell in cells)).alias(
        "texts"
    )
    entries = rows.filter(any_of(cell.where for cell in cells)).select(
        *keys, "ord", texts, cells[0].where.alias("counted")
    )
    aggregated = entries.groupBy(*order_keys_by_selectivity(keys)).agg(
        collect_ordered_list("texts", "ord").alias("pieces"),
        count_if("counted").alias("rows"),
    )
    counts = [col("rows").alias(count_as)] if count_as else []
    return aggregated.select(
        *keys, *(concat_pieces(cell).alias(cell.name) for cell in cells), *counts
    )


def _block(position_col: str) -> Column:
    return expr(f"{position_col} DIV {1 << BLOCK_BITS}")


def _with_texts(
    rows: DataFrame, cells: Sequence[CellSpec], text: Callable[[CellSpec], str]
) -> DataFrame:
    fields = ", ".join(f"{text(cell)} AS `{cell.name}`" for cell in cells)
    return rows.selectExpr("* EXCEPT (pieces)", f"struct({fields}) AS texts")


def _concat_pieces_sql(cell: CellSpec) -> str:
    """Build SQL that concatenates the cell's field across `pieces`, giving null if all are null."""
    texts = f"pieces.`{cell.name}`"
    return (
        f"if(array_max({texts}) IS NULL, NULL, array_join({texts}, {cell.separator!r}))"
    )
