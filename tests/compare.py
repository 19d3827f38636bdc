"""Order-insensitive row comparisons, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wattmill.schemas import TABLE_SCHEMAS
from wattmill.sources.tables import table_path

Rows = DataFrame | Iterable[Sequence]

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "VARCHAR[][]": "array<array<string>>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if Path(path := table_path(data_dir, name)).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match DuckDB's output for the query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, including duplicate counts. NaN equals NaN."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert _values_equal(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(rows: Rows) -> list[tuple]:
    def exact_values_first(row: tuple) -> tuple:
        exact_keys = [
            _sort_key(0 if isinstance(value, float) else value) for value in row
        ]
        return exact_keys, [
            _sort_key(value) for value in row if isinstance(value, float)
        ]

    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, local_rows), key=exact_values_first)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (1, value) if value == value else (2,)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
