"""Single-node reference SQL for validating job results.

Each statement is a file in `sql/`, in DuckDB's dialect, over views named after the input tables.
A first line such as `-- uses: prices, moves` declares dependencies, which are included as CTEs.
"""

from __future__ import annotations

from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def has_sql_equivalent(name: str) -> bool:
    """Return whether a job has a reference SQL file. Estimates and fitted models have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def _resolve_statements(name: str) -> dict[str, str]:
    """Return a statement and its transitive dependencies, keyed by name in dependency order."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    if sql.startswith(_USES_PREFIX):
        for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
            statements |= _resolve_statements(dependency.strip())
    return statements | {name: sql}


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained query that returns the same rows as the named job."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_statements(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
