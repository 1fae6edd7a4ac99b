"""Dictionary encoding: replace repeated strings with their index in a sorted list of levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from taxaledger.functions.text import french_sort_keys, is_present
from taxaledger.operators.joins import skew_aware_join, measured
from taxaledger.operators.numbering import add_row_numbers


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's distinct non-empty strings from 1, in French collation order.

    The output columns are `column`, `level` and `text`.
    """
    texts = (
        df.unpivot([], list(columns), "column", "text")
        .filter(is_present("text"))
        .distinct()
    )
    numbered = add_row_numbers(texts, ["column", *french_sort_keys("text")], "position")
    # Safe to broadcast: one row per encoded column.
    offsets = broadcast(
        numbered.groupBy("column").agg(F.min("position").alias("first"))
    )
    level = col("position") - col("first") + 1
    return numbered.join(offsets, "column").select(
        "column", level.alias("level"), "text"
    )


def encode(
    df: DataFrame, dictionaries: DataFrame, level_columns: Mapping[str, str]
) -> DataFrame:
    """Replace each string column with its level column. Null and empty strings encode to null."""
    encoded = df
    for text_col, level_col in level_columns.items():
        dictionary = _select_dictionary(dictionaries, text_col, level_col)
        encoded = skew_aware_join(encoded, dictionary, text_col, counted_in=df).drop(
            text_col
        )
    return encoded


def decode(
    df: DataFrame, dictionaries: DataFrame, level_columns: Mapping[str, str]
) -> DataFrame:
    """Replace each level column with its string column, reversing `encode`."""
    decoded = df
    for text_col, level_col in level_columns.items():
        dictionary = _select_dictionary(dictionaries, text_col, level_col)
        decoded = skew_aware_join(decoded, dictionary, level_col, counted_in=df).drop(
            level_col
        )
    return decoded


def _select_dictionary(
    dictionaries: DataFrame, text_col: str, level_col: str
) -> DataFrame:
    entries = dictionaries.filter(col("column") == text_col)
    return measured(
        entries.select(col("text").alias(text_col), col("level").alias(level_col))
    )
