"""Read the Parquet source tables and validate them against their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.schemas import SCHEMAS

# Stored types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
}


class SchemaError(ValueError):
    """A required source column is missing or has an incompatible type."""


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of the table staged by an ingest job, falling back to `<table>.parquet`."""
    staged = Dataset(spark, data_dir)
    return staged.path(table) if staged.has(table) else f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with the columns that `SCHEMAS` declares for it."""
    return conform_to_schema(
        spark.read.parquet(table_path(spark, data_dir, table)), SCHEMAS[table], table
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several source tables."""
    return [read_table(spark, data_dir, table) for table in tables]


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Map each lowercase column name to its data type."""
    return {name.lower(): data_type for name, data_type in df.dtypes}


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    """Select and cast the `schema` columns case-insensitively, or raise listing all mismatches."""
    actual_types = get_column_types(df)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in schema.items()
        if actual_types.get(name)
        not in (data_type, *_NARROWER_TYPES.get(data_type, ()))
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
