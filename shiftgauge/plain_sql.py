"""Load the readable DuckDB reference queries that the Spark code is tested against.

Each package stores them in its ``sql`` directory, one query per file. A ``-- uses: a, b``
directive lists the other files that a query depends on.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    """Return the path of every reference query, keyed by query name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def inline_dependencies(sql: str) -> str:
    """Make a statement self-contained by inlining its transitive dependencies as CTEs."""
    files = find_sql_files()
    ctes: dict[str, str] = {}

    def resolve_dependencies(query: str) -> None:
        for name in ", ".join(_USES_DIRECTIVE.findall(query)).replace(",", " ").split():
            if name not in ctes:
                body = files[name].read_text(encoding="utf-8")
                resolve_dependencies(body)
                ctes[name] = body

    resolve_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def load_statement(name: str) -> str:
    """Load a query with its dependencies inlined. It expects views named after the input tables."""
    return inline_dependencies(find_sql_files()[name].read_text(encoding="utf-8"))
