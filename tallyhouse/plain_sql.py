"""DuckDB reference queries for the jobs' output, used to verify results independently of Spark.

Each query is a file `sql/<name>.sql` next to the code it describes. It expects each feed as a view of the same
name and may use the entities defined in `model/sql/entities.sql`. `{{other}}` includes another query as a
subquery, and `{{other as of 2024-02-01}}` evaluates that query on the data that had landed by that date.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENT_PATHS = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: as of ([\d-]+))?\}\}")


def load_sql(name: str) -> str:
    """Load the query called `name` and render it as self-contained SQL."""
    return render_sql(STATEMENT_PATHS[name].read_text(encoding="utf-8"))


def render_sql(statement: str, as_of: str = "infinity") -> str:
    """Prepend the entity definitions to `statement` and expand its includes."""
    entities = (
        STATEMENT_PATHS["entities"]
        .read_text(encoding="utf-8")
        .replace("$as_of", f"TIMESTAMP '{as_of}'")
    )
    return f"{entities}SELECT * FROM (\n{_INCLUDE_PATTERN.sub(_expand_include, statement)})"


def _expand_include(match: re.Match[str]) -> str:
    name, as_of = match.groups()
    statement = STATEMENT_PATHS[name].read_text(encoding="utf-8")
    return f"({render_sql(statement, as_of) if as_of else _INCLUDE_PATTERN.sub(_expand_include, statement)})"
