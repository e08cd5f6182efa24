"""Portable SQL equivalents of the queries, for validating results in DuckDB on the same tables.

``sql/`` has one directory per query module, plus ``shared`` for common dependencies.
A file declares its dependencies in a comment, such as ``-- uses: employees, events``. An alias such
as ``all_events as events`` substitutes one file for another in all subsequent references.
"""

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for directory in (resources.files(__package__) / "sql").iterdir()
    if directory.is_dir()
    for file in directory.iterdir()
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def compose_sql(sql: str, **overrides: str) -> str:
    """Inline a query's dependencies as CTEs, resolved by name from ``overrides`` or SQL files."""
    cte_bodies: dict[str, str] = {}

    def resolve_dependencies(text: str) -> None:
        for dependency in ", ".join(_USES_PATTERN.findall(text)).split(", "):
            source, _, alias = dependency.partition(" as ")
            if source and (alias or source) not in cte_bodies:
                dependency_sql = overrides.get(source) or _read_sql(source)
                resolve_dependencies(dependency_sql)
                cte_bodies[alias or source] = dependency_sql

    resolve_dependencies(sql)
    ctes = [
        f'"{name}" AS (\n{text}\n)'
        for name, text in {**cte_bodies, "result": sql}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def has_sql(name: str) -> bool:
    """Return whether a query has a SQL equivalent."""
    return name in _SQL_FILES


def get_sql(name: str) -> str:
    """Return a query's SQL equivalent as a single statement."""
    return compose_sql(_read_sql(name))
