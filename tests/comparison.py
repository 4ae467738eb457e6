"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from farelake.catalog import with_shared_relations
from farelake.sources.dataset import TABLE_SCHEMAS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(table_name)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use shared relations such as `clean_trips`."""
    return open_duckdb(data_dir).execute(with_shared_relations(query)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a small DataFrame as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    connection = open_duckdb(data_dir)
    expected = connection.sql(query)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"found {actual_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(actual_df, expected.fetchall())


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: Sequence) -> list[str]:
    """Return a sort key with numbers rounded so floating-point error does not affect the order."""
    return [
        repr(round(value, 5) + 0.0) if isinstance(value, float | int) else repr(value)
        for value in row
    ]
