"""Load, build, check and report on a marketplace warehouse. The exit status is 1 when a quality gate fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from marketmill.plans import between_builds, build, checks, load, refresh, reports
from marketmill.quality import suites
from marketmill.queries import (
    customers,
    delivery,
    learning,
    models,
    quality,
    sales,
    upkeep,
)
from marketmill.session import get_session
from marketmill.settings import DEFAULTS, Settings
from marketmill.sources.warehouse import DEFAULT_PREFIX, Warehouse

Command = Callable[
    [SparkSession, argparse.Namespace], checks.Verdict | DataFrame | None
]

QUERIES = {
    name: function
    for module in (models, sales, customers, delivery, quality, upkeep, learning)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _attach_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix).attach()


def _build_manifest(args: argparse.Namespace) -> dict[str, str]:
    renamed = dict(pair.split("=", 1) for pair in args.export)
    return {
        name: table
        for name, table in load.DEFAULT_MANIFEST.items()
        if table not in renamed.values()
    } | renamed


def _refresh(spark: SparkSession, args: argparse.Namespace) -> checks.Verdict:
    """Run the whole daily job: load, build, check, expect and report."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    return refresh.daily_refresh(
        args.exports,
        warehouse,
        args.settings,
        _build_manifest(args),
        args.tolerant,
        args.skip_analysis,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the CSV exports as raw tables."""
    load.load_exports(
        args.exports,
        Warehouse(spark, args.warehouse, args.prefix),
        _build_manifest(args),
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the staging views, the star and the marts."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    warehouse.raw.attach()
    raw = (
        build.parquet_table_names(warehouse, args.from_parquet)
        if args.from_parquet
        else None
    )
    build.build_warehouse(warehouse, raw, args.settings, args.resume)
    return build.get_table_inventory(warehouse)


def _check(spark: SparkSession, args: argparse.Namespace) -> checks.Verdict:
    """Check the declared constraints."""
    warehouse = _attach_warehouse(spark, args)
    allowance = args.settings.allowance if args.tolerant else None
    declared = suites.all_constraints(args.settings)
    return checks.run_constraint_gate(
        spark, warehouse.table, declared, warehouse.quality_path, allowance, args.strict
    )


def _expect(spark: SparkSession, args: argparse.Namespace) -> checks.Verdict:
    """Evaluate the expectations and write their JSON report."""
    warehouse = _attach_warehouse(spark, args)
    allowance = args.settings.allowance if args.tolerant else None
    declared = suites.all_expectations(args.settings)
    verdict = checks.run_expectation_gate(
        spark, warehouse.table, declared, warehouse.quality_path, allowance
    )
    return checks.Verdict(verdict.report.drop("results"), verdict.statuses)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the report tables and the KPI document."""
    warehouse = _attach_warehouse(spark, args)
    return reports.publish_reports(
        build.load_published_models(warehouse, args.settings), warehouse.reports_path
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Make the dashboard's panels and findings from the published reports."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    edition = reports.Edition(spark, warehouse.reports_path, args.settings)
    return reports.refresh_dashboard(edition, warehouse.findings_path).panels


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a read-only SQL statement, or fetch a table by name."""
    warehouse = _attach_warehouse(spark, args)
    return (
        warehouse.table(args.statement)
        if args.statement.isidentifier()
        else warehouse.sql(args.statement)
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take in one delivery of a feed, in batch."""
    return between_builds.MERGE_JOBS[args.feed](
        _attach_warehouse(spark, args), args.path
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that appear in <inbox>/<raw table>."""
    between_builds.start_stream(
        _attach_warehouse(spark, args), args.job, args.inbox, args.every
    ).awaitTermination()


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of earlier loads, builds, reports and merges, which may be expired."""
    for folder in Warehouse(spark, args.warehouse, args.prefix).superseded():
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query straight on a folder of Parquet raw tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, on_warehouse: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--rows", type=int, default=100, help="rows of the result to print"
        )
        added.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the whole result as Parquet instead",
        )
        if on_warehouse:
            added.add_argument("warehouse", help="root folder of the warehouse")
            added.add_argument(
                "--prefix",
                default=DEFAULT_PREFIX,
                help="prefix of the catalog's namespaces",
            )
            added.add_argument(
                "--settings", type=Settings.from_toml, default=DEFAULTS, metavar="TOML"
            )
        return added

    refreshing, landing, building, checking, expecting = map(
        command, (_refresh, _load, _build, _check, _expect)
    )
    for loading in (refreshing, landing):
        loading.add_argument("exports", help="folder of the CSV exports")
        loading.add_argument(
            "--export",
            action="append",
            default=[],
            metavar="FILE=TABLE",
            help="another file name",
        )
    for gated in (refreshing, checking, expecting):
        gated.add_argument(
            "--tolerant",
            action="store_true",
            help="let defects within the allowance only warn",
        )
    refreshing.add_argument(
        "--skip-analysis", action="store_true", help="stop after the quality gates"
    )
    checking.add_argument(
        "--strict",
        action="store_true",
        help="enforce the limits of checks that only warn",
    )
    building.add_argument(
        "--resume", action="store_true", help="continue the latest build"
    )
    building.add_argument(
        "--from-parquet",
        metavar="FOLDER",
        help="read raw tables there instead of loaded ones",
    )
    for plain in (_report, _dashboard, _superseded):
        command(plain)
    command(_sql).add_argument("statement")
    merging = command(_merge)
    merging.add_argument("feed", choices=between_builds.MERGE_JOBS)
    merging.add_argument(
        "path", help="Parquet rows of the feed, or a folder of review CSV files"
    )
    streaming = command(_stream)
    streaming.add_argument("job", choices=between_builds.STREAMS)
    streaming.add_argument("inbox")
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else drain and stop",
    )
    querying = command(_query, on_warehouse=False)
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    querying.add_argument("data_dir")
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketmill").setLevel(logging.INFO)
    try:
        outcome = args.run(get_session(), args)
    except FileNotFoundError as missing:
        parser.error(str(missing))
    result = outcome.report if isinstance(outcome, checks.Verdict) else outcome
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return outcome.exit_status if isinstance(outcome, checks.Verdict) else 0
