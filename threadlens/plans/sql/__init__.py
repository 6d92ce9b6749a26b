"""Reference DuckDB queries over the input tables for jobs with exact results.

The queries are written for clarity and share no code with the Spark jobs, which are tested against
them. A ``-- uses:`` line lists the other SQL files that a query reads as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Return the query in ``<name>.sql`` with its dependencies included."""
    return prepend_dependencies(_read_sql(name))


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = (
        " ".join(re.findall(r"^-- uses: (.*)$", query, re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
