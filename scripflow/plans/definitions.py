"""Load the reference SQL definitions (DuckDB dialect) from the `sql` directory.

The definitions favour readability over scalability, and the tests compare query results against
them. A definition can select from another definition by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

SQL_SUFFIX = ".sql"


def names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_definitions())


def sql(name: str) -> str:
    """Return a definition as a single SQL statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_definitions() -> dict[str, str]:
    sql_dir = resources.files(__package__) / "sql"
    sql_files = (file for file in sql_dir.iterdir() if file.name.endswith(SQL_SUFFIX))
    return {
        file.name.removesuffix(SQL_SUFFIX): file.read_text("utf-8")
        for file in sql_files
    }


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_definitions()[name])
    dependencies = [
        dep
        for source in sources
        if source in _load_sql_definitions()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
