"""Reference SQL statements for the Spark jobs, written in the DuckDB dialect.

Each package stores its statements in its ``sql`` folder, and the tests validate the Spark jobs against
them. A statement references source tables by name. It can declare dependencies on other statements in a
``-- uses:`` line, and these are inlined as CTEs. An entry ``x AS table`` substitutes ``x`` for that
table in subsequent entries.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a statement with the given name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query, with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = [
        entry.split(" AS ")
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency[-1]} AS (\n{load_statement(dependency[0])})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
