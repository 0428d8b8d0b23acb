"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.shop import SCHEMAS
from tillhouse.plain_sql import load_sql, with_definitions

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the shared SQL definitions and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_definitions(statement)).fetchall()


@cache
def expected_rows(data_dir: str, package: str, name: str) -> list[tuple]:
    """Run the reference SQL for a predefined query and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(load_sql(package, name)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> tuple:
    exact_key = [repr(value) if not isinstance(value, float) else "" for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact_key, [
        math.inf if math.isnan(value) else round(value, 6) for value in floats
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match within float tolerance, counting duplicates and ignoring order."""
    actual_sorted, expected_sorted = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_sorted, expected_sorted):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        rows = expected.fetchall()
    assert_same_rows(actual, rows)
    return len(rows)
