"""Helpers for comparing result tables regardless of row order."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from shiftgauge.plain_sql import load_statement


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder's Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def run_reference_sql(folder: str, name: str) -> pd.DataFrame:
    """Run the named reference SQL query and return the result as a pandas DataFrame."""
    columns, rows = run_sql(folder, load_statement(name))
    return pd.DataFrame(rows, columns=columns)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to naive UTC."""

    def normalize_value(value):
        if isinstance(value, datetime.datetime):
            return value.astimezone(datetime.UTC).replace(tzinfo=None)
        return value

    return sorted(
        (tuple(map(normalize_value, row)) for row in df.collect()), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        (type(v).__name__, v) for v in row if v is not None and not isinstance(v, float)
    ]
    return exact_values, [repr(round(v, 7)) for v in row if isinstance(v, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    return left == right


def assert_rows(df: DataFrame, expected: list[tuple] | DataFrame) -> None:
    """Assert that ``df`` has exactly the expected rows, within floating-point tolerance."""
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sorted(expected, key=_row_sort_key)
    )
    actual_rows = collect_sorted_rows(df)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(folder, sql)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_rows(df, rows)
