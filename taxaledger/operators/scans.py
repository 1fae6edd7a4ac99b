"""Running aggregates over groups of any size, and binary search over sorted arrays."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    pmod,
    shiftright,
    struct,
    zeroifnull,
)

from taxaledger.operators.joins import shuffle_join
from taxaledger.session import partitions_for

# A block spans 2**16 positions, which bounds how many of a group's rows one task processes.
BLOCK_BITS = 16

_BLOCK = "_block"
_BLOCK_GROUP = "_lot"
_CARRY = "_carried"


def running_sums(
    rows: DataFrame, keys: Sequence[str], position: str, *columns: str
) -> DataFrame:
    """Replace each of `columns` with its cumulative sum per key, ordered by `position`.

    Keys may be null, and null values count as 0. `rows` is read three times, so materialize it.
    """

    def null_safe_add(local_sum: Column, carry: Column) -> Column:
        return zeroifnull(local_sum) + zeroifnull(carry)

    return _prefix_scan(rows, keys, position, columns, F.sum, null_safe_add)


def running_maxima(
    rows: DataFrame, keys: Sequence[str], position: str, *columns: str
) -> DataFrame:
    """Like `running_sums`, but for the cumulative maximum; null until the first non-null value."""
    return _prefix_scan(rows, keys, position, columns, F.max, greatest)


def count_up_to_sql(sorted_array: str, value: str, max_length: int) -> str:
    """Return SQL that counts the entries <= `value` in an ascending array by binary search.

    The array must have at most `max_length` entries.
    """
    steps = ", ".join(map(str, _search_steps(max_length)))
    step_sql = _search_step_sql(sorted_array, value, "found", "step")
    return f"aggregate(array({steps}), 0, (found, step) -> {step_sql})"


def with_count_up_to(
    rows: DataFrame, name: str, sorted_array: str, value: str, max_length: int
) -> DataFrame:
    """Add the `count_up_to_sql` count as column `name`, unrolled since lambdas skip codegen."""
    rows = rows.withColumn(name, lit(0))
    for step in _search_steps(max_length):
        rows = rows.withColumn(
            name, expr(_search_step_sql(sorted_array, value, name, step))
        )
    return rows


def _search_steps(max_length: int) -> list[int]:
    return [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]


def _search_step_sql(sorted_array: str, value: str, found: str, step: int | str) -> str:
    return (
        f"{found} + if(get({sorted_array}, {found} + {step} - 1) <= {value}, {step}, 0)"
    )


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Scan each block independently, then merge in a one-row aggregate of the preceding blocks."""
    num_partitions = partitions_for(rows.sparkSession, rows.count())
    block_index = shiftright(position, BLOCK_BITS)
    block_key = struct(*keys, block_index.alias("_number"))
    blocks = rows.withColumns(
        {_BLOCK_GROUP: _lot(keys, block_index, num_partitions), _BLOCK: block_key}
    )
    preceding = Window.partitionBy(*(col(_BLOCK)[key] for key in keys))
    preceding = preceding.orderBy(col(_BLOCK)["_number"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = blocks.groupBy(_BLOCK_GROUP, _BLOCK).agg(
        *(aggregate(name).alias(name) for name in columns)
    )
    carry = struct(*(aggregate(name).over(preceding).alias(name) for name in columns))

    running_window = Window.partitionBy(_BLOCK_GROUP, _BLOCK).orderBy(position)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    partitioned = blocks.repartitionById(num_partitions, _BLOCK_GROUP)
    scanned = partitioned.withColumns(
        {name: aggregate(name).over(running_window) for name in columns}
    )
    summaries = totals.select(
        _BLOCK_GROUP, _BLOCK, carry.alias(_CARRY)
    ).repartitionById(num_partitions, _BLOCK_GROUP)
    return (
        shuffle_join(scanned, summaries, [_BLOCK_GROUP, _BLOCK])
        .withColumns({name: merge(col(name), col(_CARRY)[name]) for name in columns})
        .drop(_BLOCK_GROUP, _BLOCK, _CARRY)
    )


def _lot(keys: Sequence[str], block_index: Column, num_partitions: int) -> Column:
    """Return a block's group id, which modulo `num_partitions` is its partition id.

    A task fits only a few full blocks, so plain hash partitioning would cause skew. Consecutive
    blocks are assigned round-robin instead, and only each round's starting partition is hashed.
    """
    offset = pmod(block_index, num_partitions)
    start = shiftright(F.hash(*keys, block_index - offset), 1)
    return start + zeroifnull(offset).cast("int")
