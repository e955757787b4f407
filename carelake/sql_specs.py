"""Reference SQL for each job's output, kept alongside the jobs as executable specifications.

The statements run on DuckDB over the landed tables and are not written to scale. Tests compare
each job's output with its statement's result. A statement may select from another by file name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_SQL_FOLDERS = ("plans/sql", "streaming/sql")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    package = resources.files("carelake")
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in _SQL_FOLDERS
        for file in package.joinpath(folder).iterdir()
    }


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    direct_deps = (
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_load_sql_files()[name])
        if table in _load_sql_files()
    )
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Return a self-contained statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
