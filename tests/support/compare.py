"""Helpers for collecting results as Python values and comparing them regardless of row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from strayhit.sources.datasets import SCHEMAS

Row = dict[str, Any]


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def run_sql(sql: str, data_dir: str) -> list[Row]:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def select_columns(rows: Iterable[Row], *columns: str) -> list[Row]:
    """Select the given columns from each row, in the given order."""
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(actual: DataFrame | list[Row], expected: list[Row]) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=False
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: list[Row]) -> list[Row]:
    def sort_key(row: Row) -> tuple[str, list[float]]:
        non_float_values = [
            value for value in row.values() if not isinstance(value, float)
        ]
        return repr(non_float_values), [
            value for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
