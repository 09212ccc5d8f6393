"""Assertions that compare a query result with expected rows or with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tartan.queries.tables import SCHEMAS


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual_df: DataFrame, expected) -> None:
    """Assert that rows match in any order, with 1e-9 tolerance for doubles. Other scalar columns form the sort key."""
    key_indexes = [
        i
        for i, (_, dtype) in enumerate(actual_df.dtypes)
        if dtype != "double" and "<" not in dtype
    ]
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows),
            key=lambda row: [(row[i] is None, row[i]) for i in key_indexes],
        )
        for rows in (actual_df.collect(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def run_sql(statement: str, data_dir):
    """Run the statement in DuckDB with the tables in `data_dir` registered as views, and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir) -> None:
    """Assert that column names, column types and rows match the result of the SQL statement."""
    expected = run_sql(statement, data_dir)
    assert actual_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_rows_equal(
        actual_df, zip(*(column.to_pylist() for column in expected.columns))
    )
