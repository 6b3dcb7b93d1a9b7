"""Helpers for comparing Spark results with DuckDB results or with expected rows computed in plain Python."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an archive folder."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output of a DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_rows(rows: Iterable[Sequence], float_columns: set[int]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        exact = [
            repr(value) for index, value in enumerate(row) if index not in float_columns
        ]
        return exact, [
            "" if row[index] is None else f"{row[index]:.5e}"
            for index in sorted(float_columns)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the result has exactly the expected rows, in any order and within floating-point tolerance."""
    actual, expected = collect_rows(result), list(expected)
    float_columns = {
        index
        for row in actual + expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_columns), _sort_rows(expected, float_columns)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names and rows as the reference SQL query."""
    expected = run_sql(data_dir, sql)
    assert result.schema.names == expected.schema.names
    assert_rows_equal(result, collect_rows(expected))
