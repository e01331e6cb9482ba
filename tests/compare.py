"""Compare Spark results with DuckDB's and with each other."""

import math
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb

from marketmill.queries import definitions
from marketmill.sources.raw import RAW_SCHEMAS, raw_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


@cache
def duck(data_dir):
    """Return an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = Path(raw_path(data_dir, table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def fetch_duckdb_rows(data_dir, statement):
    """Run a DuckDB statement and return its rows. The statement may select from any SQL definition by name."""
    return duck(data_dir).sql(definitions.inline_dependencies(statement)).fetchall()


def _normalize_rows(rows):
    normalized = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [round(value, 6) for value in row if isinstance(value, float)],
            [v is None for v in row],
        )

    return sorted(normalized, key=sort_key)


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir, statement):
    """Assert that a DataFrame has the same schema and rows as a DuckDB query over the raw tables."""
    expected = duck(str(data_dir)).sql(statement)
    types = [SPARK_TYPES[str(dtype).partition("(")[0]] for dtype in expected.types]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} != {expected.columns, types}"
    assert_same_rows(result.collect(), expected.fetchall())
