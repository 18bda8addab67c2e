"""Helpers for comparing a job's output with its reference SQL statement."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.sources.datasets import TABLES, table_path
from quoteloom.sql import load_statement


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register the tables in `data_dir` as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that rows and column types match the reference SQL output, ignoring extra result columns."""
    expected = (
        connect_duckdb(data_dir).sql(load_statement(statement_name)).to_arrow_table()
    )
    actual = result_df.toArrow().select(expected.column_names)
    assert [str(dtype).partition(",")[0] for dtype in actual.schema.types] == [
        str(dtype).partition(",")[0] for dtype in expected.schema.types
    ]
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Convert rows to tuples, with timestamps in UTC regardless of the system time zone."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert multiset equality. NaN equals NaN, and floats use a tolerance because summation order can vary."""
    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _same_row(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _same_row(left: Sequence, right: Sequence) -> bool:
    return len(left) == len(right) and all(map(_same_value, left, right))


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
