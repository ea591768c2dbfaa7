"""Reference SQL queries for validating job output with DuckDB.

Each query is stored in an ``expected`` directory next to its job and reads views named after the input tables.
``${name}`` expands to the statement or expression in ``name.sql``. ``${name|a|b}`` also substitutes
``a`` and ``b`` for ``$1`` and ``$2``.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/expected/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_expected_sql(name: str, *arguments: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    sql = re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1], sql)
    return re.sub(
        r"\$\{([^}]+)\}",
        lambda match: f"(\n{load_expected_sql(*match[1].split('|'))})",
        sql,
    )
