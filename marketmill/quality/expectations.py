"""Expectations: checks on a column's distribution that can tolerate a fraction of unexpected rows.

Unlike a constraint, an expectation always counts rows, and compares that count with the number of rows tested.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from marketmill.functions.sql import Scalar, identifier, literal, is_in
from marketmill.quality.constraints import unique, unique_combination
from marketmill.quality.tallies import (
    CountsBySpec,
    Counts,
    TableResolver,
    CountSpec,
    compute_counts,
)


@dataclass(frozen=True)
class ExpectationResult:
    """The result of evaluating an expectation. ``unexpected`` is ``None`` for table-level expectations."""

    table: str
    column_name: str
    expectation: str
    tested: int
    unexpected: int | None
    success: bool
    table_rows: int


@dataclass(frozen=True)
class RowExpectation:
    """A row-level expectation that succeeds when at least the fraction ``mostly`` of tested rows pass.

    Rows matching the SQL predicate ``skipped`` are not tested. ``offends`` is the SQL predicate for unexpected rows;
    if it is ``None``, rows with duplicate values in ``columns`` are unexpected.
    """

    table: str
    name: str
    columns: tuple[str, ...]
    skipped: str
    offends: str | None
    mostly: float = 1.0

    def tallies(self) -> tuple[CountSpec, CountSpec, CountSpec]:
        tested_sql = f"NOT ({self.skipped})"
        if self.offends is None and self.skipped == _all_null_sql(self.columns):
            # Reuse the equivalent constraint's spec so that both checks can share one shuffle of the key.
            unexpected_spec = (
                unique if len(self.columns) == 1 else unique_combination
            )(self.table, *self.columns).tally
        elif self.offends is None:
            unexpected_spec = CountSpec(self.table, tested_sql, self.columns)
        else:
            unexpected_spec = CountSpec(
                self.table, f"{tested_sql} AND ({self.offends})"
            )
        return (
            CountSpec(self.table),
            CountSpec(self.table, self.skipped),
            unexpected_spec,
        )

    def evaluate(self, counts: Mapping[CountSpec, Counts]) -> ExpectationResult:
        total_counts, skipped_counts, unexpected_counts = (
            counts[spec] for spec in self.tallies()
        )
        tested_rows = total_counts.rows - skipped_counts.rows
        unexpected_rows = (
            unexpected_counts.repeated_rows
            if self.offends is None
            else unexpected_counts.rows
        )
        if unexpected_counts.rows - tested_rows > 1:
            # A composite key's spec also counts the skipped rows as duplicates of the all-null key, so subtract them.
            unexpected_rows -= skipped_counts.rows
        success = (
            tested_rows - unexpected_rows >= Decimal(str(self.mostly)) * tested_rows
        )
        return ExpectationResult(
            self.table,
            ",".join(self.columns),
            self.name,
            tested_rows,
            unexpected_rows,
            success,
            total_counts.rows,
        )


@dataclass(frozen=True)
class RowCountExpectation:
    table: str
    minimum: int
    maximum: int

    def tallies(self) -> tuple[CountSpec]:
        return (CountSpec(self.table),)

    def evaluate(self, counts: Mapping[CountSpec, Counts]) -> ExpectationResult:
        row_count = counts[CountSpec(self.table)].rows
        return ExpectationResult(
            self.table,
            "*",
            "row_count",
            row_count,
            None,
            self.minimum <= row_count <= self.maximum,
            row_count,
        )


Expectation = RowExpectation | RowCountExpectation


def _all_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{identifier(column)} IS NULL" for column in columns)


def _value_expectation(
    table: str,
    name: str,
    columns: Sequence[str],
    unexpected_sql: str | None,
    mostly: float,
) -> RowExpectation:
    return RowExpectation(
        table, name, tuple(columns), _all_null_sql(columns), unexpected_sql, mostly
    )


def expect_not_null(table: str, column: str, mostly: float = 1.0) -> Expectation:
    """Expect the column's values to be non-null."""
    return RowExpectation(
        table, "not_null", (column,), "false", f"{identifier(column)} IS NULL", mostly
    )


def expect_unique(table: str, column: str, mostly: float = 1.0) -> Expectation:
    """Expect the column's values to be unique. Every row with a duplicated value is unexpected."""
    return _value_expectation(table, "unique", [column], None, mostly)


def expect_compound_unique(
    table: str, *columns: str, mostly: float = 1.0
) -> Expectation:
    """Expect a unique composite key. Nulls compare as equal, and rows with an all-null key are skipped."""
    return _value_expectation(table, "compound_unique", columns, None, mostly)


def expect_in_set(
    table: str, column: str, values: Iterable[Scalar], mostly: float = 1.0
) -> Expectation:
    """Expect each value in the column to be one of ``values``."""
    return _value_expectation(
        table, "in_set", [column], f"NOT {is_in(identifier(column), values)}", mostly
    )


def expect_between(
    table: str,
    column: str,
    low: Scalar = None,
    high: Scalar = None,
    strict_low: bool = False,
    mostly: float = 1.0,
) -> Expectation:
    """Expect values within the given inclusive bounds. ``strict_low`` makes the lower bound exclusive."""
    comparisons = [("<=" if strict_low else "<", low), (">", high)]
    out_of_bounds = [
        f"{identifier(column)} {op} {literal(bound)}"
        for op, bound in comparisons
        if bound is not None
    ]
    return _value_expectation(
        table, "between", [column], " OR ".join(out_of_bounds) or "false", mostly
    )


def expect_pair_greater(
    table: str,
    left_column: str,
    right_column: str,
    or_equal: bool = False,
    mostly: float = 1.0,
) -> Expectation:
    """Expect ``left_column`` to exceed ``right_column``. A row where exactly one of them is null is unexpected."""
    comparison_sql = f"{identifier(left_column)} {'>=' if or_equal else '>'} {identifier(right_column)}"
    return _value_expectation(
        table,
        "pair_greater",
        [left_column, right_column],
        f"({comparison_sql}) IS NOT TRUE",
        mostly,
    )


def expect_length(
    table: str, column: str, length: int, mostly: float = 1.0
) -> Expectation:
    """Expect strings to have exactly ``length`` characters."""
    return _value_expectation(
        table, "length", [column], f"length({identifier(column)}) <> {length}", mostly
    )


def expect_row_count(table: str, minimum: int, maximum: int) -> Expectation:
    """Expect the table's row count to be between ``minimum`` and ``maximum``, inclusive."""
    return RowCountExpectation(table, minimum, maximum)


def check_expectations(
    resolve_table: TableResolver,
    expectations: Sequence[Expectation],
    counts_cache: CountsBySpec | None = None,
) -> list[ExpectationResult]:
    """Evaluate each expectation over its full table, scanning each table once."""
    counts = compute_counts(
        resolve_table,
        (spec for expectation in expectations for spec in expectation.tallies()),
        counts_cache,
    )
    return [expectation.evaluate(counts) for expectation in expectations]
