"""Customer queries: segmentation, campaign audience and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.money import cast_money_to_double
from marketmill.operators import customers, estimates, sales
from marketmill.plans.models import Models

CAMPAIGN_STATES = 3


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, revenue, shares and repeat buyers of each customer segment."""
    return cast_money_to_double(
        customers.segment_summary(Models.from_folder(spark, data_dir).customer_segments)
    )


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of unique customers with more than one live order."""
    return customers.repeat_customer_rate(
        Models.from_folder(spark, data_dir).customer_lifetime_value
    )


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the gold segment and its share of lifetime value."""
    return customers.segment_contribution(
        Models.from_folder(spark, data_dir).customer_segments
    )


def gold_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by gold customer count."""
    return customers.segment_state_mix(
        Models.from_folder(spark, data_dir).customer_segments
    )


def gold_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by gold customer spend, with the number of gold buyers in each."""
    models = Models.from_folder(spark, data_dir)
    return cast_money_to_double(
        customers.segment_top_categories(
            models.customer_segments,
            models.fact_order_items,
            models.stg_customers,
            models.dim_products,
        )
    )


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold customers in the top three states, with each customer's favourite category."""
    models = Models.from_folder(spark, data_dir)
    segments_df, revenue_df = models.together(
        "customer_segments", "category_state_revenue"
    )
    top_states = sales.leading_states(revenue_df, CAMPAIGN_STATES)
    return cast_money_to_double(
        customers.campaign_audience(
            segments_df,
            models.fact_order_items,
            models.stg_customers,
            models.dim_products,
            top_states,
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers in each monthly cohort who purchase again in each subsequent month."""
    return cast_money_to_double(
        customers.cohort_retention(Models.from_folder(spark, data_dir).fact_orders)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and state, with totals that count each customer once."""
    return estimates.distinct_buyers(Models.from_folder(spark, data_dir).fact_orders)


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using approximate quartile boundaries, so that tied customers get the same scores."""
    return cast_money_to_double(
        estimates.customer_segments(
            Models.from_folder(spark, data_dir).customer_lifetime_value
        )
    )
