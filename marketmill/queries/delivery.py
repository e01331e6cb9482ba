"""Delivery queries: delivery times, late rates and their causes, and delivery estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators import delivery
from marketmill.plans.models import Models


def delivery_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer states by delivery time and by late rate."""
    return delivery.state_ranking(
        Models.from_folder(spark, data_dir).delivery_performance_by_state
    )


def slowest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five states with the longest delivery times."""
    return delivery.slowest_states(
        Models.from_folder(spark, data_dir).delivery_performance_by_state
    )


def fastest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three states with the shortest delivery times."""
    return delivery.fastest_states(
        Models.from_folder(spark, data_dir).delivery_performance_by_state
    )


def late_state_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight states with the highest late rates."""
    return delivery.late_state_hotspots(
        Models.from_folder(spark, data_dir).delivery_performance_by_state
    )


def national_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nationwide actual and estimated delivery times, late rate, and handling and transit times."""
    return delivery.national_delivery(
        Models.from_folder(spark, data_dir).order_measures
    )


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores for late and on-time deliveries."""
    return delivery.review_by_lateness(
        Models.from_folder(spark, data_dir).order_measures
    )


def volume_vs_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume and late rate by month."""
    return delivery.volume_vs_late_rate(
        Models.from_folder(spark, data_dir).monthly_totals
    )


def worst_late_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest late rate."""
    return delivery.worst_late_month(Models.from_folder(spark, data_dir).monthly_totals)


def delivery_by_state_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly delivery metrics with its previous month and with the national figures."""
    return delivery.delivery_by_state_monthly(
        Models.from_folder(spark, data_dir).fact_orders
    )


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance, transit time and late rate for each lane (seller state to customer state)."""
    models = Models.from_folder(spark, data_dir)
    return delivery.delivery_lanes(
        models.order_lines,
        models.order_measures,
        models.dim_sellers,
        models.dim_customers,
    )


def promise_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states whose delivery estimate exceeds the 90th percentile of actual delivery time."""
    return delivery.promise_tuning(Models.from_folder(spark, data_dir).fact_orders)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of delivery, handling and transit days by state."""
    return delivery.delivery_percentiles(
        Models.from_folder(spark, data_dir).fact_orders
    )
