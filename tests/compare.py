"""Helpers for comparing Spark results with DuckDB queries and plain Python values."""

import math

import duckdb
from pyspark.sql import DataFrame

from skillsift.plans.sql import prepend_views
from skillsift.sources.dataset import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. It may reference the plan definitions' views."""
    with connect(data_dir) as connection:
        return connection.sql(prepend_views(sql)).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples in deterministic order."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(records) -> list[tuple]:
    """Sort rows by their non-float values, then by their floats, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0, "") if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_key, [v if isinstance(v, float) else -math.inf for v in row]

    return sorted(records, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual = in_order(map(tuple, actual))
    expected = in_order(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        for a, b in zip(actual_row, expected_row):
            if isinstance(a, float) and b is not None:
                assert math.isclose(
                    a, b, rel_tol=tolerance, abs_tol=1e-12
                ), f"{actual_row} != {expected_row}"
            else:
                assert a == b, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df.collect(), expected.fetchall())
