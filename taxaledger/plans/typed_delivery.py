"""Read a delivery with schema inference: column names from headers, types from all values.

This reveals schema drift from providers and exposes columns that no job declares.
"""

import re
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    bool_and,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from taxaledger.functions.constants import constant_array
from taxaledger.functions.logic import first_match
from taxaledger.functions.text import is_present
from taxaledger.operators.frames import empty_table, union_tables
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.delimited import Dialect
from taxaledger.sources.delivery import (
    STANDARD_LAYOUT,
    Delivery,
    Layout,
    values_by_file_kind,
    select_malformed_lines,
)
from taxaledger.workspace import materialize, run_concurrently

TYPED = "typed"
QUARANTINE = "typed_quarantine"

# Column metadata records the inferred type, because an all-null column is stored as a string.
INFERRED_TYPE = "inferred_type"
EMPTY = "empty"

# Column names are collected to the driver. Exceeding this limit indicates files without a header.
MAX_COLUMNS = 10_000

# The regex that a value must match for each type, narrowest type first.
_TYPE_PATTERNS = {
    "boolean": r"(?i)\A(true|false)\z",
    "long": r"\A-?[0-9]{1,18}\z",
    "double": r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}
_SPARK_TYPES = {
    "boolean": BooleanType,
    "long": LongType,
    "double": DoubleType,
    "string": StringType,
}
_CELL_SCHEMA = {
    "file_kind": "string",
    "file_name": "string",
    "line_no": "bigint",
    "column_name": "string",
    INFERRED_TYPE: "string",
} | {f"{name}_value": name for name in _SPARK_TYPES}


def infer_columns(delivery: Delivery, lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file kind's columns from all valid rows of `lines_df`.

    Also returns the `present` and `missing` value counts and `place`, the lowest header position.
    """
    # Keep only the first occurrence of a duplicate header name.
    deduplicated_names = transform(
        "names",
        lambda name, index: when(array_position("names", name) == index + 1, name),
    )
    null_markers = values_by_file_kind(
        delivery.layout, lambda kind: kind.dialect.missing, Dialect().missing
    )
    values_df = (
        delivery.with_header(
            lines_df.filter("fault IS NULL").drop("names"),
            first_names=deduplicated_names,
        )
        .select(
            "file_kind",
            inline(arrays_zip("first_names", "fields")).alias("column_name", "field"),
        )
        .filter(col("column_name").isNotNull())
        .withColumn("text", trim("field"))
        .withColumn(
            "is_present",
            is_present("text") & ~array_contains(null_markers, col("text")),
        )
    )
    exploded_names = posexplode("names").alias("place", "column_name")
    header_columns_df = delivery.headers.select("file_kind", exploded_names)

    present_count = count_if("is_present")
    type_checks = {
        type_name: bool_and(when(col("is_present"), col("text").rlike(pattern)))
        for type_name, pattern in _TYPE_PATTERNS.items()
    }
    return (
        union_tables([values_df, header_columns_df])
        .groupBy("file_kind", "column_name")
        .agg(
            first_match({EMPTY: present_count == 0, **type_checks}, "string").alias(
                INFERRED_TYPE
            ),
            present_count.alias("present"),
            count_if(~col("is_present")).alias("missing"),
            F.min("place").alias("place"),
        )
    )


def build_merged_schemas(columns: DataFrame) -> dict[str, StructType]:
    """Build each file kind's schema from the output of `infer_columns`, in header order."""
    rows = columns.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} columns")
    schemas: dict[str, StructType] = defaultdict(StructType)
    for row in sorted(
        rows, key=lambda row: (row.file_kind, row.place, row.column_name)
    ):
        data_type = _SPARK_TYPES.get(row.inferred_type, StringType)()
        metadata = {INFERRED_TYPE: row.inferred_type}
        schemas[row.file_kind].add(row.column_name, data_type, metadata=metadata)
    return dict(schemas)


def typed_records(
    delivery: Delivery, lines_df: DataFrame, kind: str, schema: StructType
) -> DataFrame:
    """Cast the valid lines of a file kind to `schema`, prepending `_file_name` and `_line_no`.

    Columns missing from a file are null. If either lineage column collides with a header name,
    the lineage column gets extra leading underscores.
    """
    dialect = delivery.layout[kind].dialect if kind in delivery.layout else Dialect()
    column_names = constant_array(schema.names, "string")
    positions = transform(
        column_names, lambda name: array_position("names", name).cast("int") - 1
    )

    def build_lineage_column(name: str) -> Column:
        alias = f"_{name}"
        while alias in schema.names:
            alias = f"_{alias}"
        return col(name).alias(alias)

    def cast_field(index: int, field: StructField) -> Column:
        raw_value = get("fields", col("places")[index])
        if field.metadata[INFERRED_TYPE] == "string":
            text = dialect.value(raw_value)
        else:
            text = when(~trim(raw_value).isin("", *dialect.missing), trim(raw_value))
        return text.cast(field.dataType).alias(field.name, metadata=field.metadata)

    valid_df = lines_df.filter((col("file_kind") == kind) & col("fault").isNull())
    typed_columns = (cast_field(index, field) for index, field in enumerate(schema))
    indexed_df = delivery.with_header(valid_df, places=positions)
    return indexed_df.select(
        build_lineage_column("file_name"),
        build_lineage_column("line_no"),
        *typed_columns,
    )


def typed_table_name(kind: str) -> str:
    """Return the file kind as a table name, hex-encoded if it is not a safe directory name."""
    return (
        kind if re.fullmatch("[a-z][a-z0-9_]*", kind) else f"kind-{kind.encode().hex()}"
    )


def infer_delivery_schema(
    spark: SparkSession, input_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Infer each file kind's columns and types from all values, to detect schema drift."""
    delivery = Delivery.open(spark, input_dir, layout=layout)
    return infer_columns(delivery, delivery.data_lines()).drop("place")


def load_typed_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load each file kind into the table `typed/<kind>`, casting all columns to inferred types.

    Lines are parsed once, and malformed ones go to `typed_quarantine`. Returns the written tables
    unpivoted to one row per cell, with each value in the column for its type.
    """
    dataset = Dataset(spark, output_dir)
    delivery = Delivery.open(spark, input_dir, layout=layout)
    malformed_text = when(col("fault").isNotNull(), col("line_text"))
    parsed_df = (
        delivery.data_lines().withColumn("line_text", malformed_text).drop("names")
    )
    lines_df = materialize(parsed_df, "fields")

    def load_table(kind: str, schema: StructType) -> DataFrame:
        typed_df = typed_records(delivery, lines_df, kind, schema)
        return _unpivot_cells(
            kind, (dataset / TYPED).replace(typed_table_name(kind), typed_df)
        )

    _, *unpivoted_dfs = run_concurrently(
        spark,
        partial(dataset.replace, QUARANTINE, select_malformed_lines(lines_df)),
        *(
            partial(load_table, *item)
            for item in build_merged_schemas(infer_columns(delivery, lines_df)).items()
        ),
    )
    return union_tables([empty_table(spark, _CELL_SCHEMA), *unpivoted_dfs])


def _unpivot_cells(kind: str, df: DataFrame) -> DataFrame:
    def build_cell(index: int, field: StructField) -> Column:
        inferred = field.metadata[INFERRED_TYPE]
        values = (
            expr(
                f"CAST({f'c{index}' if name == inferred else 'NULL'} AS {name}) AS {name}_value"
            )
            for name in _SPARK_TYPES
        )
        labels = lit(field.name).alias("column_name"), lit(inferred).alias(
            INFERRED_TYPE
        )
        return struct(*labels, *values)

    fields = df.schema.fields[2:]
    renamed_df = df.toDF(
        "file_name", "line_no", *(f"c{index}" for index in range(len(fields)))
    )
    cells = inline(
        array(*(build_cell(index, field) for index, field in enumerate(fields)))
    )
    return renamed_df.select(
        lit(kind).alias("file_kind"), "file_name", "line_no", cells
    )
