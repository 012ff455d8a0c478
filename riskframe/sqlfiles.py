"""Loader for the DuckDB reference SQL stored alongside the queries to test their results.

A statement can include another as a subquery by naming it in double braces.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Return the contents of ``<name>.sql`` with subquery references expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
