"""Reference DuckDB queries that define each job's expected output.

Each query is stored next to the job's code as ``<job>.sql``. It favors clarity over scalability
and shares no logic with the Spark implementation, which the tests compare against it. The input
tables must be registered as views with the same names.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from pathlib import Path


def with_shared_views(query: str) -> str:
    """Prepend the views in ``shared_views.sql`` to make a query self-contained."""
    views = (
        resources.files("simtally")
        .joinpath("shared_views.sql")
        .read_text(encoding="utf-8")
    )
    return f"{views}SELECT * FROM (\n{query})"


def sql_definition(job: Callable) -> str | None:
    """Return the reference query for ``job``, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_views(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )
