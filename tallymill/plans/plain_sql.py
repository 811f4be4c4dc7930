"""Load the reference SQL used to verify job output with DuckDB on small datasets.

The queries are written for clarity and are not meant to scale. They read the raw tables as
views of the same names.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS_PATH = Path(__file__).with_name("inputs.sql")


def load_reference_sql(job: Callable) -> str | None:
    """Return the SQL stored next to the job's module with the shared views prepended, or None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_suffix(".sql")
    return with_shared_views(sql_path.read_text("utf-8")) if sql_path.exists() else None


def with_shared_views(statement: str) -> str:
    return f"{SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{statement})"
