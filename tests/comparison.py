"""Helpers to compare a job's output with its reference SQL, run in DuckDB on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of `sql`, ignoring row order."""
    expected_table = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected_table)
    for actual, expected in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual, expected)
        ), f"Got {actual} where SQL has {expected}"
    assert len(actual_rows) == len(expected_rows)
