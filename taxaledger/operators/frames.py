"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    template = "if(`{0}` = '', NULL, `{0}`) AS `{0}`"
    columns = (
        (template if dtype == "string" else "`{}`").format(name)
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*columns)


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    columns = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.range(0).filter("false").selectExpr(*columns)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named tables, recording each row's source table in `source_col`."""
    return union_tables(
        df.withColumn(source_col, lit(name)) for name, df in tables.items()
    )


def order_keys_by_selectivity(keys: Sequence[str]) -> list[str]:
    """Put the most selective key, `cd_ref`, first to speed up sorting and grouping."""
    return sorted(keys, key=lambda key: key != "cd_ref")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number as `position`.

    Spark limits each group to `n` rows before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
