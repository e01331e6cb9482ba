"""Data quality constraints and their severity thresholds.

A constraint can return its violations for remediation, or be evaluated in a batch that only counts failures.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame

from marketmill.functions.sql import Scalar, identifier, literal, named_columns, is_in
from marketmill.quality.tallies import (
    CountsBySpec,
    Counts,
    TableResolver,
    CountSpec,
    compute_counts,
    count_rows_per_key,
)

PASS, WARN, ERROR = "pass", "warn", "error"


class ViolationType(Enum):
    """The unit of failure: the :class:`Counts` field holding the count, and a SQL filter for the violating keys."""

    ROW = "rows", "true"
    VALUE = "keys", "true"
    REPEATED_VALUE = "repeated_keys", "_rows > 1"
    ORPHAN_ROW = "orphan_rows", "NOT has_parent"

    def __init__(self, counted_in: str, offending_keys: str) -> None:
        self.counted_in = counted_in
        self.offending_keys = offending_keys


@dataclass(frozen=True)
class Severity:
    """Failure count thresholds. With ``warn_only``, the error threshold applies only in strict mode."""

    warn_above: int = 0
    error_above: int = 0
    warn_only: bool = False

    def status(self, failures: int, strict: bool = False) -> str:
        if failures > self.error_above and (strict or not self.warn_only):
            return ERROR
        return WARN if failures > self.warn_above else PASS


@dataclass(frozen=True)
class Constraint:
    """A named rule on a table's columns. Use the factory functions below for the common constraint types."""

    name: str
    columns: tuple[str, ...]
    tally: CountSpec
    violation: ViolationType
    severity: Severity = Severity()

    @property
    def table(self) -> str:
        return self.tally.table

    @property
    def column_name(self) -> str:
        return ",".join(self.columns) or "*"

    def graded(self, severity: Severity) -> Constraint:
        return replace(self, severity=severity)

    def failures(self, counts: Counts) -> int:
        return getattr(counts, self.violation.counted_in)

    def violations(self, resolve_table: TableResolver) -> DataFrame:
        """Return one row per failure: a violating table row, or a violating value with its count in ``_rows``."""
        df = resolve_table(self.table).filter(self.tally.where)
        key_columns = [df[identifier(column)] for column in self.tally.key]
        if self.violation is ViolationType.ROW:
            return df
        if self.violation is ViolationType.ORPHAN_ROW:
            parent_table, parent_column = self.tally.parent
            parent_df = resolve_table(parent_table).selectExpr(
                f"{identifier(parent_column)} AS _parent"
            )
            return df.join(
                parent_df, key_columns[0] == parent_df["_parent"], "left_anti"
            )
        return (
            df.groupBy(*key_columns)
            .agg(*named_columns(_rows="count(*)"))
            .filter(self.violation.offending_keys)
        )


def _is_not_null_sql(column: str) -> str:
    return f"{identifier(column)} IS NOT NULL"


def not_null(table: str, column: str) -> Constraint:
    """Require the column to contain no nulls."""
    return Constraint(
        "not_null",
        (column,),
        CountSpec(table, f"{identifier(column)} IS NULL"),
        ViolationType.ROW,
    )


def unique(table: str, column: str) -> Constraint:
    """Require the column's values to be unique. Nulls are ignored."""
    return Constraint(
        "unique",
        (column,),
        CountSpec(table, _is_not_null_sql(column), (column,)),
        ViolationType.REPEATED_VALUE,
    )


def unique_combination(table: str, *columns: str) -> Constraint:
    """Require the columns to form a unique composite key. Nulls compare as equal."""
    return Constraint(
        "unique_combination",
        columns,
        CountSpec(table, key=columns),
        ViolationType.REPEATED_VALUE,
    )


def accepted_values(table: str, column: str, values: Iterable[Scalar]) -> Constraint:
    """Require every value in the column to be one of ``values``. Nulls are ignored."""
    violation_sql = (
        f"{_is_not_null_sql(column)} AND NOT {is_in(identifier(column), values)}"
    )
    return Constraint(
        "accepted_values",
        (column,),
        CountSpec(table, violation_sql, (column,)),
        ViolationType.VALUE,
    )


def relationship(
    table: str, column: str, parent_table: str, parent_column: str | None = None
) -> Constraint:
    """Require every non-null value to exist in the parent table. ``parent_column`` defaults to ``column``."""
    spec = CountSpec(
        table,
        _is_not_null_sql(column),
        (column,),
        (parent_table, parent_column or column),
    )
    return Constraint("relationships", (column,), spec, ViolationType.ORPHAN_ROW)


def has_parent(table: str, column: str, parent_table: str) -> Constraint:
    """Require referential integrity like :func:`relationship`, but also treat nulls as violations."""
    spec = CountSpec(table, key=(column,), parent=(parent_table, column))
    return Constraint("has_parent", (column,), spec, ViolationType.ORPHAN_ROW)


def row_rule(table: str, name: str, violation_sql: str) -> Constraint:
    """Require that no row matches the SQL predicate ``violation_sql``."""
    return Constraint(name, (), CountSpec(table, violation_sql), ViolationType.ROW)


def primary_key(table: str, column: str) -> list[Constraint]:
    return [unique(table, column), not_null(table, column)]


def foreign_key(
    table: str, column: str, parent_table: str, parent_column: str | None = None
) -> list[Constraint]:
    return [
        not_null(table, column),
        relationship(table, column, parent_table, parent_column),
    ]


@dataclass(frozen=True)
class ConstraintResult:
    constraint: Constraint
    failures: int
    table_rows: int

    def status(self, strict: bool = False) -> str:
        return self.constraint.severity.status(self.failures, strict)


def check_constraints(
    resolve_table: TableResolver,
    constraints: Sequence[Constraint],
    counts_cache: CountsBySpec | None = None,
) -> list[ConstraintResult]:
    """Count each constraint's failures over its full table, scanning each table once."""
    specs = (
        spec
        for constraint in constraints
        for spec in (constraint.tally, CountSpec(constraint.table))
    )
    counts = compute_counts(resolve_table, specs, counts_cache)
    return [
        ConstraintResult(
            constraint,
            constraint.failures(counts[constraint.tally]),
            counts[CountSpec(constraint.table)].rows,
        )
        for constraint in constraints
    ]


def find_violating_values(
    resolve_table: TableResolver, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return the key values that violate the given key, value or relationship constraints, using one shuffle.

    Columns: ``table_name``, ``column_name``, the value as strings in ``key_1``, ``key_2``..., and ``_rows``.
    """

    def select_by_spec_sql(expressions: Iterable[str]) -> str:
        return f"array({', '.join(expressions)})[tally]"

    return (
        count_rows_per_key(
            resolve_table, [constraint.tally for constraint in constraints]
        )
        .filter(
            select_by_spec_sql(
                constraint.violation.offending_keys for constraint in constraints
            )
        )
        .selectExpr(
            f"{select_by_spec_sql(literal(constraint.table) for constraint in constraints)} AS table_name",
            f"{select_by_spec_sql(literal(constraint.column_name) for constraint in constraints)} AS column_name",
            "* EXCEPT (tally, has_parent)",
        )
    )


def with_violated_rule(df: DataFrame, rules: Sequence[Constraint]) -> DataFrame:
    """Return each row once per :func:`row_rule` it violates, with the rule name in the ``rule`` column."""
    rule_names_sql = ", ".join(
        f"if({rule.tally.where}, {literal(rule.name)}, NULL)" for rule in rules
    )
    return df.selectExpr("*", f"explode(array({rule_names_sql})) AS rule").filter(
        "rule IS NOT NULL"
    )
