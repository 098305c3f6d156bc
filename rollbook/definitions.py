"""Reference SQL for the queries, run in DuckDB against views named after the source tables.

Each package stores its definitions in its ``sql`` directory. They favour clarity over performance,
and the tests compare the Spark results against them.

In a template, ``${as_of}`` expands to the report date, ``${name}`` to the contents of ``name.sql``,
and ``${name@2018-01-01}`` to that SQL rendered for the given date.
"""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

from rollbook.config import DEFAULT_CONFIG

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

_PLACEHOLDER = re.compile(r"\$\{(?P<name>\w+)(@(?P<day>[0-9-]+))?\}")


def render_sql_template(template: str, as_of: date = DEFAULT_CONFIG.as_of) -> str:
    """Recursively expand the placeholders in a SQL template."""

    def resolve_placeholder(match: re.Match) -> str:
        if match["name"] == "as_of":
            return as_of.isoformat()
        report_date = date.fromisoformat(match["day"]) if match["day"] else as_of
        return load_query_sql(match["name"], report_date)

    return _PLACEHOLDER.sub(resolve_placeholder, template)


def load_query_sql(name: str, as_of: date = DEFAULT_CONFIG.as_of) -> str:
    """Load and render the self-contained reference SQL for query ``name``."""
    return render_sql_template(SQL_FILES[name].read_text(encoding="utf-8"), as_of)
