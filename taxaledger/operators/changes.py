"""Change data capture: diff two snapshots of a keyed table and apply the resulting change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from taxaledger.functions.logic import first_match
from taxaledger.operators.frames import order_keys_by_selectivity

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each changed key with its rows as `old` and `new` structs, null where absent.

    Keys are compared with null-safe equality.
    """
    old, new = (
        df.select(*keys, struct(*old.columns).alias(name)).alias(f"{name}_side")
        for name, df in (("old", old), ("new", new))
    )
    conditions = [
        expr(f"old_side.{key} <=> new_side.{key}")
        for key in order_keys_by_selectivity(keys)
    ]
    key_exprs = (f"coalesce(old_side.{key}, new_side.{key}) AS {key}" for key in keys)
    return (
        old.join(new, conditions, "full")
        .filter("NOT old <=> new")
        .selectExpr(*key_exprs, "old", "new")
    )


def build_change_log(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `change` from `old` to `new` with the new row, or the old row for a delete."""
    change_type = first_match(
        {INSERT: col("old").isNull(), DELETE: col("new").isNull()}, UPDATE
    )
    return (
        diff_rows(old, new, keys)
        .select(change_type.alias("change"), coalesce("new", "old").alias("row"))
        .select("change", "row.*")
    )


def apply_changes(
    target: DataFrame, change_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes in `change_log` to `target`. The operation is idempotent."""
    unchanged = target.join(change_log, list(keys), "left_anti").select(*target.columns)
    return unchanged.unionByName(
        change_log.filter(col("change") != DELETE).drop("change")
    )
