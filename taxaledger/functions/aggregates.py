"""Aggregate expressions that build ordered lists.

These buffer each group's values in memory, so use them only on groups already reduced to a few
rows. For raw rows, use `operators.cells.aggregate_cells`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    collect_set,
    sort_array,
    struct,
    when,
)

from taxaledger.functions.text import as_column, blank_to_null


def collect_ordered_list(
    value: Column | str, order: Column | str, where: Column | None = None
) -> Column:
    """Collect the group's values in ascending `order`, keeping duplicates and nulls."""
    entry = struct(as_column(order).alias("order"), as_column(value).alias("value"))
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "value"
    ]


def collect_sorted_set(value: Column | str, where: Column | None = None) -> Column:
    """Collect the group's distinct non-null values in ascending order (byte order for strings)."""
    return sort_array(
        collect_set(value if where is None else when(where, as_column(value)))
    )


def concat_distinct_codes(code: Column | str, where: Column | None = None) -> Column:
    """Concatenate the group's distinct non-empty codes in byte order, separated by ', '."""
    return array_join(collect_sorted_set(blank_to_null(code), where), ", ")
