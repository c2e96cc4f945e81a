"""Reference SQL definitions of job outputs, in the DuckDB dialect.

The `.sql` file next to a job defines its expected output without regard for performance. Tests validate the
Spark code against these definitions. A first line `-- uses: a, b` declares dependencies on other definitions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.+)\n")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def load_definition(name: str) -> str:
    """Load a definition as a self-contained query over the source tables."""
    return expand_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    dependencies: dict[str, str] = {}

    def visit(query: str) -> None:
        header = _USES_PATTERN.match(query)
        for name in header[1].split(", ") if header else ():
            if name not in dependencies:
                body = _find_sql_files()[name].read_text(encoding="utf-8")
                visit(body)
                dependencies[name] = body

    visit(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
