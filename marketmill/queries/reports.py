"""Reporting jobs, run end to end in scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.plans import reports
from marketmill.plans.models import MART_TABLES, Models
from marketmill.sources.scratch import create_scratch_folder

# Columns of fact_orders that no mart or report reads.
_UNREPORTED_COLUMNS = (
    "customer_id",
    "purchased_at",
    "approved_at",
    "delivered_to_carrier_at",
    "estimated_delivery_at",
    "payment_value",
    "max_installments",
    "primary_payment_type",
)


def _report_models(spark: SparkSession, data_dir: str) -> Models:
    models = Models.from_folder(spark, data_dir)
    return models.using(fact_orders=models.fact_orders.drop(*_UNREPORTED_COLUMNS))


def _materialize_marts(spark: SparkSession, data_dir: str, *marts: str) -> Models:
    return (
        _report_models(spark, data_dir)
        .store("fact_orders", "fact_order_items", "dim_products")
        .store(*marts)
    )


def _publish_snapshot(spark: SparkSession, data_dir: str) -> reports.Edition:
    output_dir = create_scratch_folder(spark)
    reports.publish_reports(
        _materialize_marts(spark, data_dir, *MART_TABLES), output_dir
    )
    return reports.Edition(spark, output_dir)


def sales_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales tables and KPI document, and return the unrounded KPIs."""
    models = _materialize_marts(
        spark,
        data_dir,
        *(mart for mart in MART_TABLES if not mart.startswith("delivery")),
    )
    return reports.publish_reports(
        models, create_scratch_folder(spark), [reports.SALES]
    ).drop("position")


def delivery_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivery table and KPI document, and return the unrounded KPIs."""
    models = (
        _report_models(spark, data_dir)
        .store("fact_orders")
        .store("monthly_totals", "delivery_performance_by_state")
    )
    return reports.publish_reports(
        models, create_scratch_folder(spark), [reports.DELIVERY]
    ).drop("position")


def analysis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports, read each table back, and return its size and control total."""
    return _publish_snapshot(spark, data_dir).verify()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports, and return the dashboard cards and ranked panels built from the published files."""
    return reports.refresh_dashboard(
        _publish_snapshot(spark, data_dir), create_scratch_folder(spark)
    ).panels


def management_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports, and return five findings with supporting metrics from the KPI document."""
    return reports.publish_findings(
        _publish_snapshot(spark, data_dir), create_scratch_folder(spark)
    )
