"""Boolean expressions and rule evaluation with explicit null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

from taxaledger.functions.text import as_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def holds(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def not_in(value: Column | str, excluded: Iterable[str]) -> Column:
    """Check that the value is not in `excluded`. Unlike SQL's NOT IN, null returns true."""
    return ~holds(as_column(value).isin(*excluded))


def if_else(condition: Column, true_value: object, false_value: object) -> Column:
    """Return `true_value` or `false_value` based on the condition, or null if it is null."""
    return when(condition, true_value).when(~condition, false_value)


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or `default` if none match."""
    matches = (when(condition, label) for label, condition in rules.items())
    return coalesce(*matches, lit(default).cast("string"))


def first_failure(checks: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first check that is false or null, or `default` if all pass."""
    return first_match(
        {label: ~holds(check) for label, check in checks.items()}, default
    )


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules as an array, in rule order."""
    return array_compact(array(*(when(rule, label) for label, rule in rules.items())))
