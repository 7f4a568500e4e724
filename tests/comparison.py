"""Helpers for comparing a job's result with its reference SQL query, run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickpane.sql import load_statements


def run_sql(job_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a job's reference SQL on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(load_statements()[job_name])
        return result.columns, result.fetchall()


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point noise does not reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return type(left) is type(right) and left == right


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    columns = (column.to_pylist() for column in result_df.toArrow().columns)
    actual_rows = sorted(zip(*columns, strict=True), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of the job's reference SQL."""
    columns, rows = run_sql(job_name, data_dir)
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)
