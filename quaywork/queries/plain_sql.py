"""Reference DuckDB SQL over the input tables, used to validate query results."""

import inspect
from collections.abc import Callable
from pathlib import Path


def plain_sql(query: Callable) -> str | None:
    """Return runnable SQL from the ``.sql`` file next to a query, or ``None`` if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_line_formats(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_line_formats(statement: str) -> str:
    """Prepend the shared definitions in ``line_formats.sql`` to a statement."""
    shared_sql = (
        Path(__file__).with_name("line_formats.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{statement})"
