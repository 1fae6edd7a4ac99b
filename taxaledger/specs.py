"""Reference SQL queries that specify the expected output of each job.

Each query is stored in the `sql` directory next to its job and runs in DuckDB over views named after
the source tables. They are written for clarity rather than speed, and the tests compare job output
against them. A `{{name}}` placeholder inlines another query as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("taxaledger.plans", "taxaledger.streaming")


def load_spec_sql(name: str) -> str:
    """Load the query `name`, recursively expanding its subquery placeholders."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_spec_sql(match[1])})",
                template,
            )
    raise KeyError(f"no SQL statement is called {name}")
