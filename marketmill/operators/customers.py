"""Customer analysis: segment value, geographic distribution, category preferences and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketmill.functions.money import mean_amount, safe_divide
from marketmill.functions.orders import IS_ACTIVE_ORDER
from marketmill.functions.sql import literal, named_columns, is_in
from marketmill.operators.marts import filter_active_with_month
from marketmill.operators.ranking import desc_by_measure, top_k_with_share, top_k
from marketmill.operators.star import with_category


def filter_by_segment(customer_mart: DataFrame, segment: str = "gold") -> DataFrame:
    """Filter the customer mart to one segment."""
    return customer_mart.filter(f"customer_segment = {literal(segment)}")


def get_customer_order_lines(
    selected_customers: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return the selected customers' order lines for known products, with ``customer_unique_id`` and ``category``."""
    customer_keys = customers.select("customer_id", "customer_unique_id").join(
        selected_customers, "customer_unique_id", "left_semi"
    )
    return with_category(
        order_lines.join(customer_keys, "customer_id"), products, "inner"
    )


def segment_summary(customer_mart: DataFrame) -> DataFrame:
    """Summarize each segment's size, revenue and repeat buyers, with its share of total customers and revenue."""
    segments = customer_mart.groupBy("customer_segment").agg(
        *named_columns(
            customers="count(*)",
            revenue="sum(lifetime_value)",
            avg_ltv=mean_amount("lifetime_value"),
            avg_orders="avg(order_count)",
            repeat_customers="count_if(order_count > 1)",
        )
    )
    return segments.selectExpr(
        "* EXCEPT (repeat_customers)",
        f"{safe_divide('revenue', 'sum(revenue) OVER ()')} AS revenue_share",
        f"{safe_divide('customers', 'sum(customers) OVER ()')} AS customer_share",
        "repeat_customers",
    )


def repeat_customer_rate(customer_mart: DataFrame) -> DataFrame:
    """Return the share of customers with multiple orders. Most are gold or silver, not in the ``repeat`` segment."""
    return customer_mart.selectExpr(
        "count(*) AS customers",
        "count_if(order_count > 1) AS repeat_customers",
        "avg(int(order_count > 1)) AS repeat_rate",
    )


def segment_contribution(customer_mart: DataFrame, segment: str = "gold") -> DataFrame:
    """Return a segment's customer count and share of total lifetime value. Both are 0 for an empty segment."""
    in_segment = f"customer_segment = {literal(segment)}"
    share = safe_divide(
        f"sum(lifetime_value) FILTER (WHERE {in_segment})", "sum(lifetime_value)"
    )
    return customer_mart.selectExpr(
        f"count_if({in_segment}) AS customers",
        f"if(count_if({in_segment}) = 0, 0, {share}) AS revenue_share",
    )


def segment_state_mix(
    customer_mart: DataFrame, segment: str = "gold", k: int = 5
) -> DataFrame:
    """Return a segment's top ``k`` states by customer count. Shares exclude customers whose state is unknown."""
    customer_states = filter_by_segment(customer_mart, segment).selectExpr(
        "state", "1 AS customers"
    )
    return top_k_with_share(customer_states, "state", "customers", k, "state_rank")


def segment_top_categories(
    customer_mart: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    segment: str = "gold",
    k: int = 10,
) -> DataFrame:
    """Return a segment's top ``k`` categories by revenue, with the number of distinct buyers for each.

    Canceled order lines are included because they also indicate interest.
    """
    categories = (
        get_customer_order_lines(
            filter_by_segment(customer_mart, segment), order_lines, customers, products
        )
        .groupBy("category")
        .agg(
            *named_columns(
                revenue="sum(price)", buyers="count(DISTINCT customer_unique_id)"
            )
        )
    )
    return top_k(
        categories, desc_by_measure("revenue", "category"), k, "category_rank"
    ).select(
        "category",
        "category_rank",
        "revenue",
        *named_columns(**{f"{segment}_customers": "buyers"}),
    )


def campaign_audience(
    customer_mart: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    states: Sequence[str],
    segment: str = "gold",
) -> DataFrame:
    """Return a segment's customers in ``states``, each with their highest-spend category across active order lines."""
    audience = (
        filter_by_segment(customer_mart, segment)
        .filter(f"customer_unique_id IS NOT NULL AND {is_in('state', states)}")
        .select("customer_unique_id", "state", "lifetime_value", "recency_days")
    )
    favourite_categories = (
        get_customer_order_lines(
            audience,
            order_lines.filter(f"{IS_ACTIVE_ORDER} AND price IS NOT NULL"),
            customers,
            products,
        )
        .groupBy("customer_unique_id", "category")
        .agg(*named_columns(spend="sum(price)"))
        .groupBy("customer_unique_id")
        .agg(
            *named_columns(
                favourite_category="min(struct(-spend, category)).category",
                category_spend="max(spend)",
            )
        )
    )
    return audience.join(favourite_categories, "customer_unique_id", "left")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each customer's first active order.

    Orders are pre-aggregated by customer and month, so window partitions stay small even for frequent buyers.
    """
    active_months = (
        filter_active_with_month(orders)
        .filter("customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL")
        .groupBy("customer_unique_id", "month_start")
        .agg(*named_columns(spend="sum(order_total_value)"))
        .selectExpr(
            "*",
            "min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month",
        )
    )
    cohort_size = (
        "first(customers) OVER (PARTITION BY cohort_month ORDER BY months_since)"
    )
    return (
        active_months.groupBy(
            "cohort_month",
            *named_columns(
                months_since="int(months_between(month_start, cohort_month))"
            ),
        )
        .agg(*named_columns(customers="count(*)", revenue="sum(spend)"))
        .selectExpr(
            "* EXCEPT (revenue)",
            f"{cohort_size} AS cohort_size",
            f"customers / {cohort_size} AS retention",
            "revenue",
        )
    )
