"""Tests for the ordering, rounding and structure of published reports, and for the dashboard built from them."""

import csv
import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from marketmill.operators import dashboard, kpis
from marketmill.plans import reports
from marketmill.plans.models import MART_TABLES, Models
from marketmill.queries.reports import management_findings
from marketmill.settings import MonthWindow
from marketmill.sources.scratch import create_literal_df
from marketmill.sources.versions import Versions
from tests.compare import assert_same_rows, fetch_duckdb_rows


@pytest.fixture(scope="module")
def edition(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("reports"))
    reports.publish_reports(
        Models.from_folder(spark, awkward_dir).store(*MART_TABLES), output_dir
    )
    return reports.Edition(spark, output_dir)


def list_part_files(report_dir, name):
    return sorted(Path(urlparse(report_dir).path, name).glob("part-*"))


def records(report_dir, name):
    rows = []
    for part_file in list_part_files(report_dir, f"{name}.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def round_half_up(value, places):
    return float(Decimal(str(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def test_round_trip_preserves_nulls_and_strings(edition, awkward_dir):
    expected = fetch_duckdb_rows(
        awkward_dir, "SELECT * EXCLUDE (seller_rank) FROM top_sellers"
    )
    assert {"", None} <= {row[2] for row in expected}
    assert_same_rows(edition.table("top50_sellers").collect(), expected)


def test_kpi_document_is_nested_rounded_and_ordered_by_rank(edition, awkward_dir):
    (part_file,) = list_part_files(edition.folder, reports.KPI_DOCUMENT)
    document = json.loads(part_file.read_text(encoding="utf-8"))
    sales = document["sales_readiness"]
    delivery = document["delivery_readiness"]
    assert (len(sales), len(delivery)) == (18, 10)

    states_sql = "SELECT name, share FROM revenue_leaders WHERE list = 'state' ORDER BY revenue_rank LIMIT 5"
    expected_shares = [
        (state, round_half_up(share, 3))
        for state, share in fetch_duckdb_rows(awkward_dir, states_sql)
    ]
    assert list(sales["top_states_revenue_share"].items()) == expected_shares
    segments_sql = "SELECT customer_segment, customers, revenue_share, avg_ltv FROM segment_summary ORDER BY revenue DESC"
    assert list(sales["segments"].items()) == [
        (
            segment,
            {
                "customers": customers,
                "revenue_share": round_half_up(share, 3),
                "avg_ltv": round_half_up(avg_ltv, 3),
            },
        )
        for segment, customers, share, avg_ltv in fetch_duckdb_rows(
            awkward_dir, segments_sql
        )
    ]
    ((actual_days, estimated_days, late_rate, *_),) = fetch_duckdb_rows(
        awkward_dir, "FROM national_delivery"
    )
    assert delivery["national_late_rate"] == round_half_up(late_rate, 4)
    assert delivery["avg_estimated_vs_actual_days"] == {
        "est": round_half_up(estimated_days, 1),
        "act": round_half_up(actual_days, 1),
    }


def document_of(spark, *rows):
    kpi_df = create_literal_df(
        spark, rows, "kpi string, entry string, position int, value double"
    )
    return kpis.build_kpi_document(kpi_df, [reports.SALES, reports.DELIVERY])


def test_null_state_is_retained_in_ranking(spark):
    document_df = document_of(
        spark, ("slowest_states", "SP", 2, 9.25), ("slowest_states", None, 1, 12.0)
    )
    assert document_df.first().delivery_readiness.slowest_states == {
        "null": 12.0,
        "SP": 9.3,
    }


def test_kpi_cards_round_half_up_and_findings_allow_missing_values(spark):
    document_df = document_of(
        spark,
        ("peak_month", "2017-11", 1, None),
        ("peak_month_revenue", "", 1, 1234566.5),
        ("repeat_customer_rate", "", 1, 0.0405),
        ("national_avg_delivery_days", "", 1, 9.45),
    )
    display_values = [card.shown for card in dashboard.kpi_cards(document_df).collect()]
    assert display_values == ["2017-11", "R$ 1,234,567", "4.1%", None, "9.5", None]
    findings = dashboard.management_findings(document_df).collect()
    assert [row.figures for row in findings] == [
        "2017-11; R$ 1,234,567",
        "4.1%",
        None,
        None,
        None,
    ]
    assert all(row.evidence for row in findings)


def test_yearly_totals_match_reporting_window():
    layout = kpis.document_layout(MonthWindow(date(2019, 6, 1), date(2020, 12, 1)))
    assert [kpi for kpi in layout[reports.SALES] if "total" in kpi] == [
        "total_revenue_2019",
        "total_revenue_2020",
    ]


def test_dashboard_counts_input_rows_and_writes_findings(spark, edition, tmp_path):
    result = reports.refresh_dashboard(edition, str(tmp_path))
    assert result.row_counts == {
        name: len(records(edition.folder, name)) for name in reports.REPORT_TABLES
    }
    written_rows = records(Versions(spark, str(tmp_path)).latest().path, "findings")
    assert written_rows == [
        row.asDict() for row in result.findings.drop("position", "figures").collect()
    ]


def test_dashboard_raises_on_missing_file(spark, awkward_dir, tmp_path):
    reports.publish_reports(
        Models.from_folder(spark, awkward_dir), str(tmp_path), [reports.DELIVERY]
    )
    with pytest.raises(FileNotFoundError, match="monthly_sales.csv"):
        reports.refresh_dashboard(
            reports.Edition(spark, str(tmp_path)), f"{tmp_path}/findings"
        )
