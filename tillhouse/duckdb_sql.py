"""Reference implementations of the dataset queries in DuckDB SQL.

Each package stores them in its ``sql`` folder, and the tests compare the Spark results against them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Return the fully expanded SQL for ``name``, which queries views named after the dataset's tables."""
    return expand_sql_template(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_template(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement, wrapped in parentheses."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
