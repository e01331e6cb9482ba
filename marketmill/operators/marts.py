"""Business data marts.

"Revenue" includes freight in the monthly and customer marts, and excludes it for products, categories and sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from marketmill.functions.money import to_cents, mean_amount, total
from marketmill.functions.orders import (
    IS_DELIVERED_WITH_DATE,
    IS_DELIVERED,
    LATE_RATE,
    IS_ACTIVE_ORDER,
    PURCHASE_MONTH,
)
from marketmill.functions.sql import named_columns
from marketmill.operators.joins import prepare_for_skew_join
from marketmill.operators.star import with_customer, with_category
from marketmill.operators.tiles import with_tiles
from marketmill.settings import DEFAULTS
from marketmill.sources.scratch import materialize

# A customer is assigned to the first matching segment. Scores are quartiles, and 4 is best.
SEGMENT_RULES = {
    "gold": "m_score = 4 AND r_score >= 3",
    "silver": "m_score >= 3 AND r_score >= 2",
    "repeat": "order_count > 1",
    "lapsed": "r_score = 1",
    "standard": "true",
}

_MONTHLY_MEASURES = {
    "orders": "count(*)",
    "customers": "count(DISTINCT customer_unique_id)",
    "items_sold": "sum(item_count)",
    "gross_merchandise_value": "sum(gross_merchandise_value)",
    "freight_value": "sum(freight_value)",
    "total_revenue": "sum(order_total_value)",
    "avg_order_value": mean_amount("order_total_value"),
    "avg_review_score": "avg(review_score)",
    "late_delivery_rate": LATE_RATE,
}

_LINE_MEASURES = {
    "units_sold": "count(*)",
    "orders": "count(DISTINCT order_id)",
    "revenue": "sum(price)",
}


def filter_active_with_month(fact: DataFrame) -> DataFrame:
    """Filter the order or order line fact table to active orders and add the purchase month as ``month_start``."""
    return fact.filter(IS_ACTIVE_ORDER).withColumn(
        "month_start", F.expr(PURCHASE_MONTH)
    )


def monthly_sales(orders: DataFrame, count_buyers: bool = True) -> DataFrame:
    """Aggregate active orders by purchase month: volume, customers, revenue, review score and late rate.

    If ``count_buyers`` is false, the ``customers`` column is omitted and ``orders`` needs no customer columns.
    """
    measures = {
        name: expr
        for name, expr in _MONTHLY_MEASURES.items()
        if count_buyers or name != "customers"
    }
    return (
        filter_active_with_month(orders)
        .groupBy("month_start")
        .agg(*named_columns(**measures))
    )


def top_products_monthly(
    order_lines: DataFrame, products: DataFrame, n: int = DEFAULTS.top_products
) -> DataFrame:
    """Return the top ``n`` products per month, ranked by revenue, then units sold.

    Spark limits each task to ``n`` rows per month before the ranking shuffle. Categories are joined after the
    rank filter, which avoids joining all order lines to the product dimension.
    """
    rank_expr = "row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, units_sold DESC, product_id NULLS LAST)"
    top_products = (
        filter_active_with_month(order_lines)
        .groupBy("month_start", "product_id")
        .agg(*named_columns(**_LINE_MEASURES, freight="sum(freight_value)"))
        .selectExpr("*", f"{rank_expr} AS revenue_rank")
        .filter(f"revenue_rank <= {n}")
    )
    return with_category(top_products, products).selectExpr(
        "month_start",
        "product_id",
        "category",
        *_LINE_MEASURES,
        "freight",
        "revenue_rank",
    )


def category_region_sales(
    order_lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate active lines by month, category and state. A missing date, product or customer is grouped as null."""
    enriched_lines = with_customer(
        with_category(filter_active_with_month(order_lines), products), customers
    )
    return enriched_lines.groupBy("month_start", "category", "customer_state").agg(
        *named_columns(**_LINE_MEASURES)
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Aggregate active orders and spend per unique customer, across all of their ``customer_id`` values."""
    return (
        orders.filter(IS_ACTIVE_ORDER)
        .groupBy("customer_unique_id")
        .agg(
            *named_columns(
                state="min(customer_state)",
                order_count="count(*)",
                lifetime_value=total("order_total_value"),
                lifetime_merchandise_value=total("gross_merchandise_value"),
                avg_order_value=mean_amount("order_total_value"),
                first_purchase_date="min(purchase_date)",
                last_purchase_date="max(purchase_date)",
                avg_review_score="avg(review_score)",
            )
        )
    )


def with_recency(lifetime_values: DataFrame) -> DataFrame:
    """Add ``recency_days``: the days between a customer's last purchase and the latest purchase in the dataset."""
    max_purchase_date = lifetime_values.selectExpr("max(last_purchase_date)").scalar()
    return lifetime_values.withColumn(
        "recency_days", datediff(max_purchase_date, "last_purchase_date")
    )


def customer_rfm_scores(lifetime_values: DataFrame, num_tiles: int = 4) -> DataFrame:
    """Score customers by recency, frequency and monetary value (RFM), using ``num_tiles`` equal-sized buckets."""
    score_inputs = {
        "r_score": "unix_date(last_purchase_date)",
        "f_score": "order_count",
        "m_score": to_cents("lifetime_value"),
    }
    return with_tiles(
        with_recency(materialize(lifetime_values)),
        score_inputs,
        "customer_unique_id",
        num_tiles,
    )


def with_segment(rfm_scores: DataFrame) -> DataFrame:
    """Add ``customer_segment`` according to :data:`SEGMENT_RULES`."""
    cases = " ".join(
        f"WHEN {condition} THEN '{segment}'"
        for segment, condition in SEGMENT_RULES.items()
    )
    return rfm_scores.selectExpr("*", f"CASE {cases} END AS customer_segment")


def customer_metrics(lifetime_values: DataFrame) -> DataFrame:
    """Add RFM quartile scores and a segment to customer lifetime values."""
    return with_segment(customer_rfm_scores(lifetime_values))


def seller_performance(
    order_lines: DataFrame, orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute each seller's sales metrics over active lines and service metrics over delivered ones; null if none.

    Service metrics are weighted by order line: an order with three of the seller's lines counts three times.
    """
    order_metrics = orders.filter(IS_ACTIVE_ORDER).selectExpr(
        "order_id",
        f"if({IS_DELIVERED}, seller_handling_days, NULL) AS handling_days",
        f"if({IS_DELIVERED}, if(is_late, 1, 0), NULL) AS late",
        f"if({IS_DELIVERED}, review_score, NULL) AS score",
    )
    scorecards = (
        order_lines.join(prepare_for_skew_join(order_metrics, "order_id"), "order_id")
        .groupBy("seller_id")
        .agg(
            *named_columns(
                **_LINE_MEASURES,
                distinct_products="count(DISTINCT product_id)",
                avg_seller_handling_days="avg(handling_days)",
                late_rate="avg(late)",
                avg_review_score="avg(score)",
            )
        )
    )
    seller_locations = sellers.selectExpr(
        "seller_id", "state AS seller_state", "city AS seller_city"
    )
    return seller_locations.join(scorecards, "seller_id", "left")


def delivery_performance_by_state(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders by customer state: total and per-stage days, lateness, freight and review score."""
    return (
        orders.filter(IS_DELIVERED_WITH_DATE)
        .groupBy("customer_state")
        .agg(
            *named_columns(
                delivered_orders="count(*)",
                avg_delivery_days="avg(actual_delivery_days)",
                avg_estimated_days="avg(estimated_delivery_days)",
                late_rate=LATE_RATE,
                avg_days_late_when_late="avg(delivery_delay_days) FILTER (WHERE is_late)",
                avg_seller_handling_days="avg(seller_handling_days)",
                avg_carrier_transit_days="avg(carrier_transit_days)",
                avg_freight_value=mean_amount("freight_value"),
                avg_review_score="avg(review_score)",
            )
        )
    )
