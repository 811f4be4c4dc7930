"""Helpers for comparing job output with DuckDB reference results on the same tables."""

import math
from pathlib import Path

import duckdb

from tallymill.plans.plain_sql import load_reference_sql, with_shared_views
from tallymill.sources.tables import TABLE_SCHEMAS, table_path

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    table = df.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(data_dir, query: str) -> list[tuple]:
    """Query the raw tables and shared views, sorting the rows as ``collect_sorted_rows`` does."""
    with connect(data_dir) as connection:
        return _sort_rows(connection.sql(with_shared_views(query)).fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, allowing for floating-point error due to summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, job, data_dir) -> None:
    """Assert that the result has the same columns, types and rows as the job's reference SQL."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_reference_sql(job))
        types = [str(sql_type).lower() for sql_type in expected.types]
        assert result_df.dtypes == [
            (name, SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(expected.columns, types)
        ]
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def _sort_rows(rows) -> list[tuple]:
    def non_float_sort_key(row):
        return [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
