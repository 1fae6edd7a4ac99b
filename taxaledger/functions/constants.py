"""Array literal expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build a typed array literal. Unlike `lit`, it is a single expression regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
