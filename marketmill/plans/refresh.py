"""The daily pipeline from CSV exports to published reports. A failed quality gate blocks the reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from marketmill.plans.build import build_warehouse, load_published_models
from marketmill.plans.checks import Verdict, run_constraint_gate, run_expectation_gate
from marketmill.plans.load import DEFAULT_MANIFEST, load_exports
from marketmill.plans.reports import Edition, publish_reports
from marketmill.quality import suites
from marketmill.quality.constraints import ERROR, PASS
from marketmill.quality.profiles import row_counts
from marketmill.quality.tallies import CountsBySpec
from marketmill.session import run_concurrently
from marketmill.settings import DEFAULTS, Settings
from marketmill.sources.scratch import create_literal_df
from marketmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED = "skipped"


class _Outcome(NamedTuple):
    status: str
    row_count: int | None = None
    errors: int | None = None
    warnings: int | None = None


def _result_from_counts(counts: Mapping[str, int]) -> _Outcome:
    return _Outcome(PASS, sum(counts.values()), 0, 0)


def _result_from_gate(gate_result: Verdict) -> _Outcome:
    return _Outcome(
        gate_result.status,
        len(gate_result.statuses),
        gate_result.errors,
        gate_result.warnings,
    )


def daily_refresh(
    export_dir: str,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    tolerant: bool = False,
    skip_analysis: bool = False,
) -> Verdict:
    """Load the exports, build the warehouse, check constraints and expectations, and publish the reports.

    If a stage reports an error, the remaining stages are skipped, the previous reports stay in place, and the
    result's ``exit_status`` is 1. A ``tolerant`` run downgrades failures within ``settings.allowance`` to warnings;
    it neither removes nor repairs the failing rows. Every stage publishes atomically, so the job is safe to rerun
    after an interruption at any point. The result's report has one row per stage.
    """
    spark = warehouse.spark
    report_dir = warehouse.quality_path
    tolerance = settings.allowance if tolerant else None
    count_cache: CountsBySpec = {}

    def load() -> _Outcome:
        return _result_from_counts(load_exports(export_dir, warehouse, manifest))

    def build() -> _Outcome:
        built_tables = build_warehouse(warehouse, settings=settings)
        return _result_from_counts(
            row_counts(run_concurrently(spark, warehouse.table, built_tables))
        )

    def constraints() -> _Outcome:
        suite = suites.all_constraints(settings)
        return _result_from_gate(
            run_constraint_gate(
                spark,
                warehouse.table,
                suite,
                report_dir,
                tolerance,
                counted=count_cache,
            )
        )

    def expectations() -> _Outcome:
        suite = suites.all_expectations(settings)
        return _result_from_gate(
            run_expectation_gate(
                spark,
                warehouse.table,
                suite,
                report_dir,
                tolerance,
                counted=count_cache,
            )
        )

    def analysis() -> _Outcome:
        if skip_analysis:
            return _Outcome(SKIPPED)
        publish_reports(
            load_published_models(warehouse, settings), warehouse.reports_path
        )
        return _result_from_counts(
            row_counts(Edition(spark, warehouse.reports_path, settings).tables())
        )

    stages: list[Callable[[], _Outcome]] = [
        load,
        build,
        constraints,
        expectations,
        analysis,
    ]
    report_rows, statuses = [], []
    for position, stage in enumerate(stages, start=1):
        result = _Outcome(SKIPPED) if ERROR in statuses else stage()
        log.info("stage %s: %s", stage.__name__, result.status)
        report_rows.append((stage.__name__, position, *result))
        statuses.append(result.status)
    schema = "stage string, position int, status string, row_count bigint, errors int, warnings int"
    return Verdict(create_literal_df(spark, report_rows, schema), statuses)
