"""Reference implementations of the queries in DuckDB SQL, written for clarity over speed.

The tests compare each Spark query with the statement of the same name. In files under `sql/`,
a `{{name}}` placeholder expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").glob("*/*.sql")
}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement exists for `name`."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement and expand its placeholders. It expects views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
