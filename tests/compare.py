"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return a table's rows as tuples in stored order, converting arrays to tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = (
        [_to_hashable(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns))


def read_export_text(path: str) -> str:
    """Return the text of an export's part files, concatenated in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(path).glob("[!._]*"))
    ).decode()


def read_current(table_dir: Path) -> pa.Table:
    """Read a published table through its `CURRENT` pointer file, as an external consumer would."""
    paths = (table_dir / "CURRENT").read_text().splitlines()
    return pa.concat_tables(
        (pq.read_table(table_dir / p) for p in paths), promote_options="default"
    )


def assert_rows(actual: pa.Table | DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a table contains exactly the expected rows, in any order."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(expected)
    missing = expected_counts - actual_counts
    unexpected = actual_counts - expected_counts
    if missing or unexpected:
        raise AssertionError(
            f"{missing.total()} rows missing, such as {list(missing)[:3]}; "
            f"{unexpected.total()} rows too many, such as {list(unexpected)[:3]}"
        )


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _schema_signature(actual) == _schema_signature(expected), (
        _schema_signature(actual),
        _schema_signature(expected),
    )
    assert expected.num_rows, "an empty result would prove nothing"
    assert_rows(actual, to_tuples(expected))


def _schema_signature(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _to_hashable(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value
