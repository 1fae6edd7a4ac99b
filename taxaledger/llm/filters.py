"""Helpers for joining per-document and per-group results back to the input rows.

These results grow with the corpus, so they are never broadcast and query plans are similar at any scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from taxaledger.operators.joins import skew_aware_join


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow table with at most one row per `doc_id`.

    Uses a shuffle hash join built on `decisions`, so the texts are shuffled but not sorted.
    """
    joined = documents.join(decisions.hint("shuffle_hash"), "doc_id", how)
    added_columns = [name for name in joined.columns if name not in documents.columns]
    return joined.select(
        *(col(f"`{name}`") for name in [*documents.columns, *added_columns])
    )


def join_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Inner-join rows to their materialized groups, using the group size `n` to salt skewed keys."""
    return skew_aware_join(
        df, groups, join_key, "inner", broadcast_limit=-1, frequency="n"
    )
