"""Tests for the daily refresh job and the CLI."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from marketmill.cli import main
from marketmill.plans.refresh import daily_refresh
from marketmill.plans.reports import Edition
from marketmill.settings import FailureTolerance, MonthWindow, Settings
from marketmill.sources.versions import Versions
from marketmill.streaming.reviews import ReviewUpsert
from tests.rows import (
    collect_as_dict,
    make_valid_tables,
    make_order_item,
    make_order,
    make_payment,
    make_review,
    make_review_file,
    update,
    write_exports,
    write_parquet,
)

SMALL_DATA_SETTINGS = Settings(min_orders=1)


def test_quality_gate_errors_block_report_publishing(spark, warehouse, tmp_path):
    def run_refresh(name, table_overrides, settings=SMALL_DATA_SETTINGS, **options):
        return daily_refresh(
            write_exports(tmp_path / name, **make_valid_tables() | table_overrides),
            warehouse,
            settings,
            **options,
        )

    underpaid_run = run_refresh(
        "underpaid",
        {"order_payments": [make_payment(f"o{n}", "1.00") for n in range(1, 5)]},
    )
    assert (underpaid_run.statuses, underpaid_run.exit_status) == (
        ["pass", "pass", "warn", "pass", "pass"],
        0,
    )
    assert collect_as_dict(underpaid_run.report, "stage", "row_count")["load"] == sum(
        map(len, make_valid_tables().values())
    )
    published_dir = Edition(spark, warehouse.reports_path).folder

    duplicate_item_overrides = {
        "order_items": [*make_valid_tables()["order_items"], make_order_item("o1")]
    }
    blocked_run = run_refresh("repeated", duplicate_item_overrides)
    assert (blocked_run.statuses, blocked_run.exit_status) == (
        ["pass", "pass", "error", "skipped", "skipped"],
        1,
    )
    assert collect_as_dict(blocked_run.report, "stage")["analysis"][3:] == (
        None,
        None,
        None,
    )
    constraint_results_df = spark.read.json(
        Versions(spark, f"{warehouse.quality_path}/constraints").latest().path
    )
    assert (
        constraint_results_df.count(),
        constraint_results_df.filter("status = 'error'").count(),
    ) == (76, 2)

    low_volume_run = run_refresh("too few", {}, Settings())
    assert (low_volume_run.statuses, low_volume_run.exit_status) == (
        ["pass", "pass", "pass", "error", "skipped"],
        1,
    )
    assert Edition(spark, warehouse.reports_path).folder == published_dir

    tolerant_run = run_refresh(
        "tolerated", duplicate_item_overrides, Settings(), tolerant=True
    )
    assert tolerant_run.statuses == ["pass", "pass", "warn", "warn", "pass"]
    assert (
        Edition(spark, warehouse.reports_path).table("monthly_sales").first().items_sold
        == 5
    )


def test_settings_are_read_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "top_products = 20\n[window]\nlast = 2017-12-01\n[allowance]\nshare = 0.01\n"
    )
    window = MonthWindow(last=date(2017, 12, 1))
    tolerance = FailureTolerance(share=Decimal("0.01"))
    assert Settings.from_toml(path) == Settings(
        top_products=20, window=window, allowance=tolerance
    )
    path.write_text("top_produts = 20")
    with pytest.raises(TypeError, match="top_produts"):
        Settings.from_toml(path)


def test_cli_end_to_end(spark, warehouse, tmp_path, capsys):
    exports_dir = write_exports(tmp_path / "exports", **make_valid_tables())
    (tmp_path / "small.toml").write_text('min_orders = 1\ncurrency = "$"')
    settings_args = ["--settings", str(tmp_path / "small.toml")]

    def run_cli(command, *args):
        status = main([command, warehouse.root, *args, "--prefix", warehouse.prefix])
        return status, capsys.readouterr().out

    status, stdout = run_cli("refresh", exports_dir, "--skip-analysis", *settings_args)
    assert status == 0 and "skipped" in stdout
    spark.sql(f"DROP DATABASE {warehouse.staging.namespace} CASCADE")
    spark.sql(f"DROP DATABASE {warehouse.analytics.namespace} CASCADE")

    assert run_cli("check", "--strict")[0] == 0
    assert run_cli("expect")[0] == 1
    assert "peak_month" in run_cli("report")[1]
    assert "$ 48" in run_cli("dashboard", *settings_args)[1]
    assert "books" in run_cli("sql", "dim_products")[1]
    run_cli(
        "sql",
        "SELECT sum(price) AS revenue FROM fact_order_items",
        "--save",
        f"{tmp_path}/result",
    )
    assert spark.read.parquet(f"{tmp_path}/result").first().revenue == 40

    landing_dir = tmp_path / "inbox" / "raw_review_files"
    landing_dir.mkdir(parents=True)
    filename, _, content = make_review_file(
        "new.csv", make_review("r9", "o1", "1", "2018-01-01 00:00:00")
    )
    (landing_dir / filename).write_text(content)
    run_cli("stream", "review-upsert", str(landing_dir.parent))
    reviews_df = ReviewUpsert(
        spark, f"{warehouse.feeds_path}/review-upsert"
    ).reviews.read()
    assert collect_as_dict(reviews_df, "order_id", "review_score") == {
        "o1": 1,
        "o2": 5,
        "o3": 5,
        "o4": 5,
    }

    (landing_dir / "ragged.csv").write_text("review_id,order_id\nr1,o1,one too many\n")
    assert "one too many" in run_cli("merge", "review-files", str(landing_dir))[1]

    def run_merge(feed, table, row, output_name):
        write_parquet(tmp_path / f"{output_name}.parquet", table, [row])
        run_cli(
            "merge",
            feed,
            f"{tmp_path}/{output_name}.parquet",
            "--save",
            f"{tmp_path}/{output_name}",
        )
        return spark.read.parquet(f"{tmp_path}/{output_name}")

    for n in (1, 2):
        cancellation = update(n, "2018-01-01", make_order(f"o{n}", status="canceled"))
        assert (
            run_merge("order-updates", "raw_order_updates", cancellation, f"mart{n}")
            .first()
            .orders
            == 4 - n
        )
        address_change = ("s1", date(2018, n, 1), f"{n}", "lagoa", "SP")
        assert (
            run_merge(
                "seller-exports", "raw_seller_exports", address_change, f"history{n}"
            ).count()
            == n
        )
    assert warehouse.sql("SELECT orders FROM merged_monthly_sales").collect() == [(2,)]

    run_cli("load", exports_dir)
    superseded_by_layer = Counter(
        path.split("/")[-3] for path in run_cli("superseded")[1].splitlines()
    )
    assert superseded_by_layer == {"raw": 9, "merged": 1}
    run_cli("build")
    assert warehouse.table("merged_monthly_sales").first().orders == 4


def test_cli_runs_query(spark, data_dir, capsys):
    assert main(["query", "national_delivery", data_dir]) == 0
    assert "avg_delivery_days" in capsys.readouterr().out


def test_cli_reports_missing_warehouse(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["report", str(tmp_path)])
    assert "No warehouse has been built" in capsys.readouterr().err
