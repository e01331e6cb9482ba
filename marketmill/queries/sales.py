"""Sales analysis queries by period, product, region and seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.money import cast_money_to_double
from marketmill.operators import sales
from marketmill.plans.models import Models
from marketmill.plans.reports import publish_category_state_tables
from marketmill.sources.scratch import materialize, create_scratch_folder


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in the reporting window, with its peak, yearly totals, seasonality and growth."""
    return cast_money_to_double(
        sales.monthly_trend(Models.from_folder(spark, data_dir).monthly_totals)
    )


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest revenue."""
    return cast_money_to_double(
        sales.peak_month(Models.from_folder(spark, data_dir).monthly_totals)
    )


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar year within the reporting window."""
    return cast_money_to_double(
        sales.revenue_by_year(Models.from_folder(spark, data_dir).monthly_totals)
    )


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of the year by mean revenue."""
    return sales.seasonality(Models.from_folder(spark, data_dir).monthly_totals)


def top_products_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products for each month in the reporting window."""
    return cast_money_to_double(
        sales.top_products_in_window(
            Models.from_folder(spark, data_dir).top_products_monthly
        )
    )


def top_product_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months each product was a top product, and its rank in the peak month."""
    models = Models.from_folder(spark, data_dir)
    return sales.top_product_persistence(
        models.top_products_monthly, models.monthly_totals
    )


def top_product_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct monthly top products and core products (those ranked often enough to always keep in stock)."""
    return sales.top_product_core(top_product_persistence(spark, data_dir))


def revenue_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top categories and states by revenue, and the categories of the monthly top products."""
    models = Models.from_folder(spark, data_dir)
    return cast_money_to_double(
        sales.revenue_leaders(
            models.category_state_revenue, models.top_products_monthly
        )
    )


def category_state_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for the top eight categories in the top five states, and write it as two wide tables."""
    revenue_df = Models.from_folder(spark, data_dir).category_state_revenue
    return cast_money_to_double(
        publish_category_state_tables(revenue_df, create_scratch_folder(spark))
    )


def category_state_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue with the top categories as rows and the top states as columns, both in rank order."""
    revenue_df = Models.from_folder(spark, data_dir).category_state_revenue
    states = sales.leading_states(revenue_df, 5)
    return cast_money_to_double(
        sales.category_state_crosstab(
            sales.category_state_cells(revenue_df, states), states
        )
    )


def seller_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue across all sellers, flagging the top sellers that account for 80% of it."""
    revenue_df = Models.from_folder(spark, data_dir).seller_performance.select(
        "seller_id", "revenue"
    )
    return cast_money_to_double(sales.seller_pareto(revenue_df))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics and cumulative revenue share for the top 50 sellers."""
    return cast_money_to_double(
        sales.top_sellers(
            materialize(Models.from_folder(spark, data_dir).seller_performance)
        )
    )


def sellers_to_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak-month volume, core products and service metrics for the sellers that account for 80% of revenue."""
    models = Models.from_folder(spark, data_dir).store(
        "seller_performance", "monthly_totals", "top_products_monthly"
    )
    performance_df = models.seller_performance
    monthly_df = models.monthly_totals
    persistence_df = sales.top_product_persistence(
        models.top_products_monthly, monthly_df
    )
    pareto_df = sales.seller_pareto(performance_df)
    return cast_money_to_double(
        sales.sellers_to_prepare(
            pareto_df,
            performance_df,
            models.fact_order_items,
            persistence_df,
            monthly_df,
        )
    )
