"""Numeric parsing for string columns. Invalid input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    repeat,
    rtrim,
    when,
)
from pyspark.sql.types import DataType

from taxaledger.functions.text import as_column

_DIGITS_PATTERN = r"\A[0-9]+\z"
# Captures sign, integer part, fraction and exponent. Requires a digit before the exponent.
_NUMBER_PATTERN = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)
_MAX_BIGINT_DIGITS = 19


def is_digits(text: Column | str) -> Column:
    """Check whether the text is non-empty and contains only ASCII digits."""
    return as_column(text).rlike(_DIGITS_PATTERN)


def parse_double(text: Column | str) -> Column:
    """Parse a number such as ' -3', '.5' or '1e+05' as a double, returning null on overflow."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_unsigned_integer(
    text: Column | str, data_type: DataType | str = "bigint"
) -> Column:
    """Parse a digits-only string as `data_type`, returning null on overflow."""
    text = as_column(text)
    return when(is_digits(text), text.try_cast(data_type))


def parse_signed_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a bigint, returning null on overflow."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_whole_number(text: Column | str) -> Column:
    """Parse a spreadsheet-formatted integer such as ' 12 ', '12.0' or '1e+05' as a bigint.

    The decimal point is shifted with string operations, because casting through a double would
    lose precision for ids above 2**53.
    """
    text = as_column(text)
    sign, int_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = rtrim(concat(int_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    num_zeros = length(int_part) + shift - length(digits)
    expanded = concat(sign, digits, repeat(lit("0"), num_zeros.try_cast("int")))
    return (
        when(is_digits(text), text)
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(digits == "", "0")
        .when(num_zeros.between(0, _MAX_BIGINT_DIGITS), expanded)
        .try_cast("bigint")
    )
