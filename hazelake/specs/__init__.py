"""Reference SQL for validating query results against DuckDB.

A query's spec is the file `sql/<name>.sql` next to its `queries.py`. It expects the input
tables as views with the same names, and may use the CTEs defined in `inputs.sql` and `layers.sql`.
The macros `{instant:ts}`, `{number:json}`, `{category:pm25}` and `{ranked:mean}` expand to the
expressions in the SQL files of the same names.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

# `layers.sql` is rendered once per CTE prefix: for the archive, the topic, and both combined.
_FEED_PREFIXES = ("", "topic_", "combined_")
_MACRO_PATTERN = re.compile(r"\{(\w+):(\w[^{}]*)\}")


def load_query_spec(query: Callable) -> str | None:
    """Return the DuckDB SQL for a query function, or None if it has no exact expected result."""
    spec_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        expand_shared_sql(spec_path.read_text("utf-8")) if spec_path.is_file() else None
    )


def expand_shared_sql(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement and expand all macros."""
    layers = [
        _read_shared_sql("layers").replace("{feed}", prefix)
        for prefix in _FEED_PREFIXES
    ]
    ctes = ",\n".join([_read_shared_sql("inputs"), *layers])
    sql = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    return _MACRO_PATTERN.sub(
        lambda match: _read_shared_sql(match[1]).replace("{column}", match[2]), sql
    )


def _read_shared_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text("utf-8")
