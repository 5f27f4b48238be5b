"""Helpers for comparing Spark results against DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-11, abs_tol=1e-11)
    return type(got) is type(expected) and got == expected


def assert_same_rows(got: list, expected: list, ordered: bool = False) -> None:
    """Assert that rows are equal, with a float tolerance far below any rounding precision."""
    got, expected = [tuple(row) for row in got], [tuple(row) for row in expected]
    if not ordered:
        got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    for got_row, expected_row in zip(got, expected):
        assert len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str, ordered: bool = False):
    """Assert that `df` has the same columns and rows as `query` run on the tables in `data_dir`."""
    connection = connect(data_dir)
    expected = connection.sql(query)
    assert df.columns == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall(), ordered)
