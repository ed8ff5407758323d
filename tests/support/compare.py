"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from sessionflow.sources.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return type(got) is type(wanted) and got == wanted
