"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moodwire.sources.capture import TABLES


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timezone-aware UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(_cast_to_utc(column).to_pylist() for column in table.columns))
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, tolerating nulls and small floating-point errors."""

    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 6) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that a result has exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a capture's tables and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
        return pa.table(connection.sql(query).arrow())


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _is_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    is_timestamp = pa.types.is_timestamp(column.type)
    return column.cast(pa.timestamp("us", "+00:00")) if is_timestamp else column


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
