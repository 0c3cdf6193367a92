"""Loads the reference SQL for each query, written in the DuckDB dialect.

Each package stores its statements in its ``sql`` directory, and the tests validate Spark's results
against them. Within a statement, ``{{name}}`` includes another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql(name: str) -> str:
    """Load the statement ``name`` and recursively expand its includes."""
    template = list_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
