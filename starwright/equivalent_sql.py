"""Reference DuckDB SQL queries that the tests compare job results against.

Each package stores its queries in a ``sql`` directory, one file per result. Queries read the source
tables as views, and ``$name`` includes the query in ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$([a-z][a-z0-9_]*)")


def load_sql_by_job(*extra_dirs: Path) -> dict[str, str]:
    """Return all queries keyed by file stem, with ``$name`` includes expanded."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    queries = {
        path.stem: path.read_text("utf-8") for d in sql_dirs for path in d.glob("*.sql")
    }

    def render_sql(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{render_sql(match[1])})", queries[name]
        )

    return {name: render_sql(name) for name in sorted(queries)}
