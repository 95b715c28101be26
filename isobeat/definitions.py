"""Reference SQL definitions, stored next to the jobs as one ``<result>.sql`` file per result.

Each is a brute-force DuckDB query that is not meant to scale. They document the exact rules,
and the tests validate the Spark jobs against them. A definition references raw tables and
other definitions by name.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL of every definition, keyed by result name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    return _get_query_dependencies(definitions()[name])


def standalone_sql(name: str, table_overrides: Mapping[str, str] | None = None) -> str:
    """Return a definition as a single statement that reads only the raw tables."""
    return inline_definitions(f"SELECT * FROM {name}", table_overrides or {})


def inline_definitions(query: str, table_overrides: Mapping[str, str]) -> str:
    """Return ``query`` with the definitions it depends on prepended as CTEs.

    ``table_overrides`` maps raw table names to replacement queries over the raw tables.
    """
    aliases = {table: f"FROM other_{table}" for table in table_overrides}
    statement = _prepend_ctes(
        aliases
        | {name: definitions()[name] for name in _get_query_dependencies(query)},
        query,
    )
    override_ctes = {f"other_{table}": sql for table, sql in table_overrides.items()}
    return (
        _prepend_ctes(override_ctes, f"FROM ({statement})")
        if override_ctes
        else statement
    )


def _get_query_dependencies(query: str) -> list[str]:
    dependencies = []
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if source in definitions():
            dependencies += [*get_dependencies(source), source]
    return list(dict.fromkeys(dependencies))


def _prepend_ctes(ctes: Mapping[str, str], query: str) -> str:
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\n{query}"
