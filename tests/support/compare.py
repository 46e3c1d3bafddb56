"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from landfall.definitions import load_sql_definition
from landfall.sources.tables import SCHEMAS
from tests.support.sources import source_table


def connect(source_dir: str, **overrides: list[dict]) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection exposing each raw table in ``source_dir``, using rows from ``overrides`` where given."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir) / f"{name}.parquet"
        if name in overrides:
            connection.from_arrow(source_table(name, overrides[name])).create(name)
        else:
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query_reference_sql(
    source_dir: str, definition: str, query: str = "FROM defined", **overrides
) -> list[tuple]:
    """Register a SQL definition as the view ``defined`` and run ``query`` against it."""
    with connect(source_dir, **overrides) as connection:
        connection.sql(f"CREATE VIEW defined AS {load_sql_definition(definition)}")
        return connection.sql(query).fetchall()


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value) -> tuple:
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (2, float(f"{value:.12g}"))
        return (0,) if value is None else (2, value)

    return tuple(map(value_sort_key, row))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows are equal as multisets. Floats use a tolerance because summation order can vary."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _rows_equal(actual_row, expected_row)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def _rows_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(map(_values_equal, left, right))


def assert_matches_reference_sql(
    result_df: DataFrame, source_dir: str, definition: str
) -> None:
    assert result_df.columns == [
        column[0]
        for column in query_reference_sql(source_dir, definition, "DESCRIBE defined")
    ]
    assert_same_rows(result_df, query_reference_sql(source_dir, definition))


def job_name(parameter) -> str:
    """Test ids for ``(job, definition)`` pairs."""
    return getattr(parameter, "__name__", "sql")
