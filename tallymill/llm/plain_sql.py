"""Reference SQL for validating corpus queries against DuckDB on small datasets."""

from collections.abc import Callable
from pathlib import Path


def get_corpus_sql(query: Callable) -> str | None:
    """Return the contents of the SQL file named after the query, or None if there is no such file."""
    sql_path = Path(__file__).with_name(f"{query.__name__}.sql")
    return sql_path.read_text("utf-8") if sql_path.exists() else None
