"""Helpers for comparing Spark results with DuckDB or plain Python reference results on the same tables."""

from __future__ import annotations

import math
from collections import namedtuple
from collections.abc import Iterable, Sequence
from itertools import groupby
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.builders import ALL_TABLES
from touchcredit.queries.catalog import with_shared_views

Rows = DataFrame | Iterable[Sequence]

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in `data_dir`."""
    conn = duckdb.connect()
    for table in ALL_TABLES:
        if (path := Path(data_dir, f"{table.name}.parquet")).exists():
            conn.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{path}')"
            )
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query, which may reference the shared views, and return its rows as named tuples."""
    result = connect_duckdb(data_dir).sql(with_shared_views(sql))
    return list(
        map(namedtuple("Row", result.columns, rename=True)._make, result.fetchall())
    )


def load_journeys(data_dir: str) -> dict[str, list[tuple]]:
    """Return each conversion's touches in journey order, for brute-force checks in plain Python."""
    touches = fetch_sql_rows(
        data_dir, "-- uses: touches\nSELECT * FROM touches ORDER BY conv_id, position"
    )
    return {
        conv_id: list(journey)
        for conv_id, journey in groupby(touches, key=lambda touch: touch.conv_id)
    }


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `actual_df` has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert actual_df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floating-point values within `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
