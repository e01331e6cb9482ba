"""Reference implementations of each query, written independently in DuckDB SQL under ``sql/``.

The tests compare the Spark queries against these statements. A statement may select from another by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

from marketmill.sources.raw import RAW_SCHEMAS

_SOURCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load the unmodified text of every SQL statement, keyed by name."""
    sql_files = sorted(
        files(__package__).joinpath("sql").iterdir(), key=lambda sql_file: sql_file.name
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }


def resolve_dependencies(statement: str) -> list[str]:
    """Return the names of the transitive dependencies of ``statement`` in topological order."""
    direct_deps = [
        name
        for name in dict.fromkeys(_SOURCE_PATTERN.findall(statement))
        if name in statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(statements()[name]), name)
        )
    )


def inline_dependencies(statement: str) -> str:
    """Inline a statement's dependencies as CTEs, so that it reads only from the raw tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]})"
        for name in resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def _connect_with_empty_raw_tables():
    # DuckDB is only needed for testing, so the rest of the package must import without it.
    import duckdb

    connection = duckdb.connect()
    for table, schema in RAW_SCHEMAS.items():
        connection.execute(
            f"CREATE TABLE {table} ({schema.replace('timestamp_ntz', 'timestamp')})"
        )
    return connection


def with_output_types(statement: str) -> str:
    """Inline a statement's dependencies and cast its decimal columns to double to match the Spark query output."""
    inlined_sql = inline_dependencies(statement)
    relation = _connect_with_empty_raw_tables().sql(inlined_sql)
    decimal_columns = [
        name
        for name, dtype in zip(relation.columns, relation.types, strict=True)
        if str(dtype).startswith("DECIMAL")
    ]
    casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in decimal_columns)
    return (
        f"SELECT * REPLACE ({casts}) FROM (\n{inlined_sql})"
        if decimal_columns
        else inlined_sql
    )


def get_reference_sql(name: str) -> str:
    """Return the reference SQL that produces the expected result of the query ``name``."""
    return with_output_types(statements()[name])
