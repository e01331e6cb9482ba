"""Warehouse model queries, each computed directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.money import cast_money_to_double
from marketmill.operators import marts, star
from marketmill.plans.models import Models


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with padded zip prefixes and normalised cities and states."""
    return Models.from_folder(spark, data_dir).stg_customers


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with padded zip prefixes and normalised cities and states."""
    return Models.from_folder(spark, data_dir).stg_sellers


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one centroid per zip prefix, using only coordinates within the country's bounding box."""
    return Models.from_folder(spark, data_dir).stg_geolocation


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a normalised status and parsed lifecycle timestamps."""
    return Models.from_folder(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order items, one row per unit sold."""
    return cast_money_to_double(Models.from_folder(spark, data_dir).stg_order_items)


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payments with a normalised payment type."""
    return cast_money_to_double(Models.from_folder(spark, data_dir).stg_order_payments)


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently answered review for each order."""
    return Models.from_folder(spark, data_dir).stg_order_reviews


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed products with their volume and English category name."""
    return Models.from_folder(spark, data_dir).stg_products


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension: each customer record with its zip prefix centroid."""
    return Models.from_folder(spark, data_dir).dim_customers


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension: each seller with its zip prefix centroid."""
    return Models.from_folder(spark, data_dir).dim_sellers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: category, listing attributes, weight and volume."""
    return Models.from_folder(spark, data_dir).dim_products


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item fact table, used to attribute revenue to products and sellers."""
    return cast_money_to_double(Models.from_folder(spark, data_dir).fact_order_items)


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count and value by order ID, including IDs missing from the orders export."""
    return cast_money_to_double(
        star.order_item_rollup(Models.from_folder(spark, data_dir).stg_order_items)
    )


def order_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount paid, instalments and payment type by order ID, including IDs missing from the orders export."""
    return cast_money_to_double(
        star.order_payment_rollup(
            Models.from_folder(spark, data_dir).stg_order_payments
        )
    )


def order_delivery_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery stage durations in days and its late delivery flag."""
    return star.order_delivery_measures(Models.from_folder(spark, data_dir).stg_orders)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table: customer, value, payment, review and delivery details per order."""
    return cast_money_to_double(Models.from_folder(spark, data_dir).fact_orders)


def star_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, category and state for order items with a matching date, product and customer."""
    models = Models.from_folder(spark, data_dir)
    return cast_money_to_double(
        star.star_revenue(
            models.fact_order_items,
            models.dim_date,
            models.dim_products,
            models.stg_customers,
        )
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order, customer, revenue, review and late delivery metrics."""
    return cast_money_to_double(Models.from_folder(spark, data_dir).monthly_sales)


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by revenue for each month."""
    return cast_money_to_double(
        Models.from_folder(spark, data_dir).top_products_monthly
    )


def category_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, orders and revenue by month, category and customer state."""
    return cast_money_to_double(
        Models.from_folder(spark, data_dir).category_region_sales
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime order count and spend per unique customer."""
    return cast_money_to_double(
        Models.from_folder(spark, data_dir).customer_lifetime_value
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) quartile scores per unique customer."""
    lifetime_value_df = Models.from_folder(spark, data_dir).customer_lifetime_value
    rfm_input_df = lifetime_value_df.select(
        "customer_unique_id", "order_count", "lifetime_value", "last_purchase_date"
    )
    return cast_money_to_double(marts.customer_rfm_scores(rfm_input_df))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer mart: lifetime value, RFM scores and segment per unique customer."""
    return cast_money_to_double(Models.from_folder(spark, data_dir).customer_metrics)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, handling time, late delivery and review metrics per seller."""
    return cast_money_to_double(Models.from_folder(spark, data_dir).seller_performance)


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time, late delivery and stage duration metrics by customer state."""
    return Models.from_folder(spark, data_dir).delivery_performance_by_state
