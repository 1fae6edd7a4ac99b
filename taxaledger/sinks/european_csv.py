"""CSV for French spreadsheets: semicolons, decimal commas, quoted strings and unquoted NA for null.

Quoting all strings and nothing else distinguishes null, the empty string and the code 'NA'. Spark's
CSV writer does not support this, so records are formatted with expressions and written as text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StructField

from taxaledger.session import shuffle_partitions
from taxaledger.sources.text_files import split_records
from taxaledger.vocabulary import MISSING

# Part numbers have five digits. Beyond this limit, file name order would not match record order.
MAX_PARTS = 100_000

_FIELD_PATTERN = ';("(?:[^"]++|"")*+"|[^;]*+)'


def write(rows: DataFrame, order: Sequence[Column | str], path: str) -> None:
    """Write UTF-8 part files that concatenate in name order into a sorted CSV with one header."""
    if rows.isEmpty():
        lines_df = rows.sparkSession.range(1, numPartitions=1).select(_header(rows))
    else:
        # The first range partition always contains the first sorted row, the only one with id 0.
        header = when(monotonically_increasing_id() == 0, _header(rows))
        lines_df = _sort_for_export(rows, order).select(
            concat_ws("\n", header, _format_record(rows))
        )
    lines_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def write_groups(
    rows: DataFrame, group: str, order: Sequence[Column | str], path: str
) -> None:
    """Write one sorted CSV per `<group>=<value>` partition, excluding the `group` column."""
    data_df = rows.drop(group)
    headers_df = rows.select(group).distinct().withColumn("_header", _header(data_df))
    lines_df = rows.unionByName(headers_df, allowMissingColumns=True)
    sorted_df = _sort_for_export(lines_df, [group, asc_nulls_last("_header"), *order])
    writer = sorted_df.select(
        group, coalesce("_header", _format_record(data_df))
    ).write.partitionBy(group)
    writer.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as string columns, using the lowercased header for column names."""
    records_df = split_records(spark, path).withColumn(
        "cells", parse_record_cells("record_text")
    )
    header_names = records_df.filter("first_line = 1").first().cells
    columns = (
        col("cells")[index].alias(name.lower())
        for index, name in enumerate(header_names)
    )
    return records_df.filter("first_line > 1").select(*columns)


def parse_record_cells(record: Column | str) -> Column:
    """Parse an exported record into an array of strings."""
    return transform(
        regexp_extract_all(concat(lit(";"), record), lit(_FIELD_PATTERN)), _text
    )


def _sort_for_export(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    partition_args = (
        [MAX_PARTS] if shuffle_partitions(rows.sparkSession) > MAX_PARTS else []
    )
    return rows.repartitionByRange(*partition_args, *order).sortWithinPartitions(*order)


def _header(rows: DataFrame) -> Column:
    return lit(
        ";".join(
            '"{}"'.format(_format_header(n).replace('"', '""')) for n in rows.columns
        )
    )


def _format_record(rows: DataFrame) -> Column:
    return F.expr(f"concat_ws(';', {', '.join(map(_format_cell_sql, rows.schema))})")


def _format_header(column_name: str) -> str:
    """Format a column name as export consumers expect it, e.g. CD_REF, PN_det or Groupe."""
    return (
        "Groupe"
        if column_name == "groupe"
        else re.sub("_DET$", "_det", column_name.upper())
    )


def _format_cell_sql(field: StructField) -> str:
    expr = f"string(`{field.name}`)"
    if isinstance(field.dataType, FractionalType):
        expr = f"translate(regexp_replace({expr}, '[.]0+$', ''), '.', ',')"
    elif isinstance(field.dataType, BooleanType):
        expr = f"upper({expr})"
    elif not isinstance(field.dataType, IntegralType):
        expr = f"""concat('"', replace({expr}, '"', '""'), '"')"""
    return f"coalesce({expr}, '{MISSING}')"


def _text(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != MISSING, field)
