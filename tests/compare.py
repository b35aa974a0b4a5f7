"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb
import pyarrow as pa

from wingbeat.sources import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.timestamp()
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot affect the row order."""
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    return (
        repr(["float" if isinstance(value, float) else value for value in row]),
        floats,
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_matches_sql(
    result: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert column names and rows match the query, ignoring row order; return the row count."""
    expected_table = connection.sql(sql).to_arrow_table()
    assert result.column_names == expected_table.column_names
    actual = _to_sorted_rows(result)
    expected = _to_sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)
