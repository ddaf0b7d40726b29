"""Reference DuckDB queries for jobs with deterministic output, used to verify them on small datasets.

Each query is stored as ``sql/<job name>.sql`` next to the job's module and may use the views defined
in ``shared_views.sql``. The input tables must be registered under their own names.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the complete query for ``job``, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return prepend_shared_views(sql_file.read_text()) if sql_file.is_file() else None


def prepend_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a query."""
    shared_views = (files(__package__) / "sql" / "shared_views.sql").read_text()
    return f"{shared_views}SELECT * FROM (\n{query})"
