"""Assertion helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gradehouse.sources.schemas import SCHEMAS


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the school tables in a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that the schema and rows match the result of a DuckDB query."""
    expected = run_sql(folder, sql)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        result.schema.simpleString() == expected_schema
    ), f"{result.schema.simpleString()} != {expected_schema}"
    assert_rows_equal(result, collect_sorted_rows(expected))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
