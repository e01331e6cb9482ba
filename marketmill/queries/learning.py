"""Machine learning queries. Predictive models use a time-based train/test split and return predictions with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.orders import IS_DELIVERED_WITH_DATE, REVIEW_SCORES
from marketmill.functions.sql import literal, is_in
from marketmill.learning import (
    attribution,
    clustering,
    forecast,
    medians,
    order_models,
    recommendations,
)
from marketmill.operators import customers, delivery, staging
from marketmill.plans.models import Models
from marketmill.sources.scratch import materialize

_ORDER_COLUMNS = (
    "order_id",
    "purchased_at",
    "seller_id",
    "is_late",
    "actual_delivery_days",
)


def _train_test_split(orders: DataFrame, models: Models) -> tuple[DataFrame, DataFrame]:
    materialized_df = materialize(orders)
    cutoff = literal(models.settings.train_before)
    return materialized_df.filter(f"purchased_at < {cutoff}"), materialized_df.filter(
        f"purchased_at >= {cutoff}"
    )


def _delivered_with_basket(models: Models) -> DataFrame:
    return order_models.with_basket(
        models.fact_orders.filter(IS_DELIVERED_WITH_DATE),
        models.order_lines,
        models.dim_products,
    )


def _delivered_with_route(models: Models) -> DataFrame:
    return order_models.with_route(
        _delivered_with_basket(models), models.dim_sellers, models.dim_customers
    ).selectExpr(
        *_ORDER_COLUMNS,
        "estimated_delivery_days",
        "seller_handling_days",
        "carrier_transit_days",
        "seller_state",
        "customer_state",
        "distance_km",
        "weight_g",
    )


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test order's probability of late delivery, using features available at purchase time."""
    models = Models.from_folder(spark, data_dir)
    train_df, test_df = _train_test_split(_delivered_with_route(models), models)
    scored_df = order_models.fit_late_delivery_risk(train_df).score(
        test_df, "late_probability"
    )
    return scored_df.select("order_id", "is_late", "late_probability")


def delivery_promise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delivery days to promise for each test order, targeting an on-time rate of about 90 percent."""
    models = Models.from_folder(spark, data_dir)
    train_df, test_df = _train_test_split(
        _delivered_with_route(models).filter("actual_delivery_days >= 0"), models
    )
    return (
        order_models.DeliveryPromiseModel(train_df)
        .promise(test_df)
        .select("order_id", "actual_delivery_days", "promised_days")
    )


def low_review_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test order's probability of a low review score, using features available at delivery time."""
    models = Models.from_folder(spark, data_dir)
    reviewed_df = (
        _delivered_with_basket(models)
        .filter(is_in("review_score", REVIEW_SCORES))
        .selectExpr(
            *_ORDER_COLUMNS,
            "delivery_delay_days",
            "item_count",
            "several_sellers",
            "review_score",
        )
    )
    train_df, test_df = _train_test_split(reviewed_df, models)
    scored_df = order_models.fit_low_review_risk(train_df).score(
        test_df, "low_probability"
    )
    return scored_df.selectExpr(
        "order_id", f"{order_models.IS_LOW_REVIEW} AS is_low", "low_probability"
    )


def delivery_days_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller and state effects on delivery days, each controlling for the other."""
    models = Models.from_folder(spark, data_dir)
    return attribution.delivery_days_attribution(
        delivery.shipments(models.order_lines, models.fact_orders)
    )


def regional_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster demand by location into eight hubs and assign each zip prefix to a hub."""
    models = Models.from_folder(spark, data_dir)
    return clustering.regional_hubs(
        models.stg_orders, models.stg_customers, models.stg_geolocation
    )


def robust_zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each zip prefix's coordinates, which is robust to mistyped outliers."""
    geolocation_df = Models.from_folder(spark, data_dir).raw("raw_geolocation")
    return medians.geometric_medians(staging.filter_points_in_bounds(geolocation_df))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly units per category over a four-week horizon, alongside the actual units sold."""
    models = Models.from_folder(spark, data_dir)
    return forecast.category_demand_forecast(
        models.fact_order_items, models.dim_products, models.settings.forecast_from
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five clusters, returned alongside their rule-based segment."""
    return clustering.customer_clusters(
        Models.from_folder(spark, data_dir).customer_segments
    )


def gold_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five products each gold customer is most likely to buy next, excluding previous purchases."""
    models = Models.from_folder(spark, data_dir)
    purchases_df = recommendations.get_distinct_purchases(
        models.fact_order_items, models.stg_customers, models.dim_products
    )
    return recommendations.recommend(
        purchases_df, customers.filter_by_segment(models.customer_segments)
    )
