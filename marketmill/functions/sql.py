"""Convert SQL expression strings to columns, and settings to SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | bool | int | float | Decimal | date | None


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword: ``named_columns(orders="count(*)")`` gives ``count(*) AS orders``."""
    return [
        expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def evaluate_once(columns: Iterable[str]) -> str:
    """Wrap expensive ``expression AS name`` columns in a generator so downstream filters don't re-evaluate them.

    With a plain projection, Spark inlines a column's full expression into every predicate that references it.
    It doesn't push these filters down through a generator.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def identifier(name: str) -> str:
    """Quote a column, table or database name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate. ``None`` in ``values`` matches null, and an empty ``values`` matches nothing."""
    values = list(values)
    in_list = ", ".join(literal(value) for value in values if value is not None)
    predicate = f"{expression} IN ({in_list})" if in_list else "false"
    return (
        f"({predicate} OR {expression} IS NULL)" if None in values else f"({predicate})"
    )


def nulls_last(*expressions: str) -> str:
    """Build struct fields that make ``min(struct(...))`` order by these expressions with nulls last."""
    return ", ".join(
        f"{expression} IS NULL, {expression}" for expression in expressions
    )
