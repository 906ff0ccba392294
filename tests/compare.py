"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert collect_rows(df) == Counter(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert non-empty tables match in schema and rows. Doubles allow for summation-order error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows > 0
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert actual_col.to_pylist() == pytest.approx(
                expected_col.to_pylist(), rel=1e-12
            ), field.name
        elif not actual_col.equals(expected_col):
            for row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert row == expected_row, f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())
