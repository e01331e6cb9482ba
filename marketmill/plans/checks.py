"""Constraint and expectation quality gates. Each runs all of its checks, reports the results, and returns a status."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketmill.quality.constraints import (
    ERROR,
    PASS,
    WARN,
    Constraint,
    ConstraintResult,
    check_constraints,
)
from marketmill.quality.expectations import (
    Expectation,
    ExpectationResult,
    check_expectations,
)
from marketmill.quality.tallies import CountsBySpec, TableResolver
from marketmill.settings import FailureTolerance
from marketmill.sources.scratch import create_literal_df
from marketmill.sources.versions import Versions

_EXPECTATION_FIELDS = "column_name string, expectation string, tested bigint, unexpected bigint, success boolean"
_REPORT_SCHEMA = (
    "table_name string, row_count bigint, success boolean, n_expectations int, failed array<string>, "
    f"overall_success boolean, results array<struct<{_EXPECTATION_FIELDS}, status string>>"
)


@dataclass(frozen=True)
class Verdict:
    """The result of a quality gate: its report and the status of each check."""

    report: DataFrame
    statuses: Sequence[str]

    @property
    def errors(self) -> int:
        return self.statuses.count(ERROR)

    @property
    def warnings(self) -> int:
        return self.statuses.count(WARN)

    @property
    def status(self) -> str:
        return ERROR if self.errors else WARN if self.warnings else PASS

    @property
    def exit_status(self) -> int:
        """1 on any error, else 0. Warnings never fail a run."""
        return int(self.status == ERROR)


def _constraint_status(
    result: ConstraintResult, tolerance: FailureTolerance | None, strict: bool
) -> str:
    status = result.status(strict)
    within_tolerance = tolerance is not None and not tolerance.exceeded_by(
        result.failures, result.table_rows
    )
    return WARN if status == ERROR and within_tolerance else status


def _expectation_status(
    result: ExpectationResult, tolerance: FailureTolerance | None
) -> str:
    if result.success:
        return PASS
    within_tolerance = tolerance is not None and not tolerance.exceeded_by(
        result.unexpected or 0, result.table_rows
    )
    return WARN if within_tolerance else ERROR


def _write_report(report_df: DataFrame, path: str) -> str:
    with Versions(report_df.sparkSession, path).publish() as version_dir:
        report_df.coalesce(1).write.json(version_dir, ignoreNullFields=False)
    return version_dir


def run_constraint_gate(
    spark: SparkSession,
    resolve_table: TableResolver,
    constraints: Sequence[Constraint],
    report_dir: str | None = None,
    tolerance: FailureTolerance | None = None,
    strict: bool = False,
    counted: CountsBySpec | None = None,
) -> Verdict:
    """Check constraints and report the failure count and status of each.

    ``resolve_table`` looks up a table by name, e.g. ``warehouse.table``. Errors within ``tolerance`` are downgraded
    to warnings. ``strict`` enforces the thresholds of checks that otherwise only warn. If ``report_dir`` is set, the
    report is also written as JSON to ``<report_dir>/constraints``. Gates on the same, unchanged tables can share a
    ``counted`` cache so that common counts are computed only once.
    """
    results = check_constraints(resolve_table, constraints, counted)
    statuses = [_constraint_status(result, tolerance, strict) for result in results]
    report_df = create_literal_df(
        spark,
        [
            (
                constraint.table,
                constraint.column_name,
                constraint.name,
                result.failures,
                status,
            )
            for constraint, result, status in zip(
                constraints, results, statuses, strict=True
            )
        ],
        "table_name string, column_name string, check_name string, failures bigint, status string",
    )
    if report_dir:
        _write_report(report_df, f"{report_dir}/constraints")
    return Verdict(report_df, statuses)


def expectation_details(
    spark: SparkSession,
    resolve_table: TableResolver,
    expectations: Sequence[Expectation],
) -> DataFrame:
    """Return one row per expectation, with its tested and unexpected row counts."""
    rows = [
        (result.table, *_to_detail_row(result))
        for result in check_expectations(resolve_table, expectations)
    ]
    return create_literal_df(spark, rows, f"table_name string, {_EXPECTATION_FIELDS}")


def _to_detail_row(result: ExpectationResult) -> tuple:
    return (
        result.column_name,
        result.expectation,
        result.tested,
        result.unexpected,
        result.success,
    )


def run_expectation_gate(
    spark: SparkSession,
    resolve_table: TableResolver,
    expectations: Sequence[Expectation],
    report_dir: str,
    tolerance: FailureTolerance | None = None,
    counted: CountsBySpec | None = None,
) -> Verdict:
    """Evaluate expectations and write a JSON line per table to ``<record_under>/expectations``, pass or fail.

    The verdict's report is that file as read back. ``counted`` is as in :func:`constraint_gate`.
    """
    results = check_expectations(resolve_table, expectations, counted)
    overall_success = all(result.success for result in results)
    report_rows = []
    for table in dict.fromkeys(result.table for result in results):
        table_results = [result for result in results if result.table == table]
        failed = sorted(
            result.expectation for result in table_results if not result.success
        )
        details = [
            (*_to_detail_row(result), _expectation_status(result, tolerance))
            for result in table_results
        ]
        report_rows.append(
            (
                table,
                table_results[0].table_rows,
                not failed,
                len(table_results),
                failed,
                overall_success,
                details,
            )
        )
    version_dir = _write_report(
        create_literal_df(spark, report_rows, _REPORT_SCHEMA),
        f"{report_dir}/expectations",
    )
    report_df = spark.read.schema(_REPORT_SCHEMA).json(version_dir, mode="FAILFAST")
    return Verdict(
        report_df, [_expectation_status(result, tolerance) for result in results]
    )
