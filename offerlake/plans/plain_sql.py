"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements in ``sql/`` are written for clarity, not scale. Tests compare each query with its reference SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(query_name: str) -> str:
    """Return a query's SQL, with its dependencies from ``sql/shared/`` prepended as CTEs."""
    shared_ctes = {
        path.stem: path.read_text(encoding="utf-8")
        for path in (_SQL_DIR / "shared").glob("*.sql")
    }
    dependencies: list[str] = []

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_ctes and name not in dependencies:
                resolve_dependencies(shared_ctes[name])
                dependencies.append(name)

    body = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    resolve_dependencies(body)
    if not dependencies:
        return body
    cte_definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})" for name in dependencies
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"
