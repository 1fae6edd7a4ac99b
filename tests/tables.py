"""Helpers for building small source tables from inline test data."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from taxaledger.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing values with null."""
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string such as 'id bigint, name string'."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(schema, row)) for row in rows))
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to `output_dir` as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def delivery_lines(files: Mapping[tuple[str, str], Sequence[str]]) -> list[dict]:
    """Build `delivery_lines` rows from a mapping of (file kind, file name) to lines."""
    return [
        {"file_kind": kind, "file_name": name, "line_no": line_no, "line_text": text}
        for (kind, name), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
