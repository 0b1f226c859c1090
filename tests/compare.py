"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shoptrail.sources import schemas

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in schemas.BY_TABLE:
        path = Path(source, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def query(source: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables and return its rows."""
    with connect(source) as connection:
        return connection.execute(sql).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, so the order is independent of partitioning."""
    return sort_rows(map(tuple, df.collect()))


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values. Floats may differ slightly, so they only break ties."""

    def sort_key(row: tuple) -> tuple[str, str]:
        return repr(
            [None if isinstance(value, float) else value for value in row]
        ), repr(row)

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use ``rel_tol=1e-9``."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> int:
    """Assert that a DataFrame matches the query's schema and rows, and return the row count."""
    with connect(source) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_same_rows(rows_of(df), expected_rows)
    return len(expected_rows)
