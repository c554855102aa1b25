"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each query is stored in the ``sql`` directory next to its job and computes the expected result from
raw rows, without optimization. Tests compare the Spark jobs against these queries. A ``{{name}}``
placeholder includes another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load a SQL definition, expanding its includes into one statement over the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
