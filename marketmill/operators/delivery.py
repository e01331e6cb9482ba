"""Delivery performance analysis: duration, late rates, time per delivery stage and impact on review scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from marketmill.functions.geo import great_circle_km
from marketmill.functions.orders import (
    IS_DELIVERED_WITH_DATE,
    IS_DELIVERED,
    LATE_RATE,
    PURCHASE_MONTH,
)
from marketmill.functions.sql import named_columns
from marketmill.operators.ranking import desc_by_measure, top_k
from marketmill.operators.sales import filter_to_window
from marketmill.settings import DEFAULTS, MonthWindow


def state_ranking(states: DataFrame, num_hotspots: int = 8) -> DataFrame:
    """Rank the delivery mart's states by delivery time and late rate, flagging the top ``num_hotspots`` late rates."""
    return states.selectExpr(
        "customer_state",
        "delivered_orders",
        "avg_delivery_days",
        "avg_freight_value",
        "late_rate",
        "row_number() OVER (ORDER BY avg_delivery_days DESC, customer_state NULLS LAST) AS slow_rank",
        "row_number() OVER (ORDER BY avg_delivery_days NULLS LAST, customer_state NULLS LAST) AS fast_rank",
        "row_number() OVER (ORDER BY late_rate DESC, customer_state NULLS LAST) AS late_rank",
    ).selectExpr("*", f"late_rank <= {num_hotspots} AS is_hotspot")


def slowest_states(states: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` states with the longest average delivery time."""
    delivery_days = states.select("customer_state", "avg_delivery_days")
    return top_k(
        delivery_days,
        desc_by_measure("avg_delivery_days", "customer_state"),
        k,
        "slow_rank",
    )


def fastest_states(states: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` states with the shortest average delivery time."""
    delivery_days = states.select("customer_state", "avg_delivery_days")
    return top_k(
        delivery_days,
        [asc_nulls_last("avg_delivery_days"), asc_nulls_last("customer_state")],
        k,
        "fast_rank",
    )


def late_state_hotspots(states: DataFrame, k: int = 8) -> DataFrame:
    """Return the ``k`` states with the highest late rate, with their order count, delivery time and freight."""
    metrics = states.select(
        "customer_state",
        "delivered_orders",
        "avg_delivery_days",
        "avg_freight_value",
        "late_rate",
    )
    return top_k(
        metrics, desc_by_measure("late_rate", "customer_state"), k, "late_rank"
    )


def national_delivery(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders into one row: actual and estimated days, late rate and days per stage.

    Each average ignores nulls independently, so the three stages may not sum to the total.
    """
    return orders.filter(IS_DELIVERED).selectExpr(
        "avg(actual_delivery_days) AS avg_delivery_days",
        "avg(estimated_delivery_days) AS avg_estimated_days",
        "avg(int(is_late)) AS late_rate",
        "avg(approval_days) AS avg_approval_days",
        "avg(seller_handling_days) AS avg_seller_handling_days",
        "avg(carrier_transit_days) AS avg_carrier_transit_days",
    )


def review_by_lateness(orders: DataFrame) -> DataFrame:
    """Compute the average review score and delay for late and on-time orders."""
    return (
        orders.filter(f"{IS_DELIVERED_WITH_DATE} AND review_score IS NOT NULL")
        .groupBy("is_late")
        .agg(
            *named_columns(
                orders="count(*)",
                avg_review="avg(review_score)",
                avg_delay_days="avg(delivery_delay_days)",
            )
        )
    )


def volume_vs_late_rate(
    monthly_sales: DataFrame, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Return monthly order volume and late percentage, to show whether carriers keep up with peak demand."""
    return filter_to_window(monthly_sales, window).selectExpr(
        "month_start",
        "orders",
        "100 * late_delivery_rate AS late_percent",
        "row_number() OVER (ORDER BY late_delivery_rate DESC, month_start) = 1 AS is_worst",
    )


def worst_late_month(
    monthly_sales: DataFrame, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Return the month in ``window`` with the highest late rate, breaking ties by earliest month."""
    months = filter_to_window(monthly_sales, window).select(
        "month_start", "late_delivery_rate"
    )
    return months.orderBy(*desc_by_measure("late_delivery_rate", "month_start")).limit(
        1
    )


def delivery_by_state_monthly(orders: DataFrame) -> DataFrame:
    """Aggregate deliveries by state and purchase month, adding the previous-month and national late rates."""
    prev_month_frame = "ORDER BY month_start RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING"
    national_window = "OVER (PARTITION BY month_start)"
    return (
        orders.filter(f"{IS_DELIVERED_WITH_DATE} AND purchase_date IS NOT NULL")
        .groupBy(*named_columns(month_start=PURCHASE_MONTH), "customer_state")
        .agg(
            *named_columns(
                delivered_orders="count(*)",
                avg_delivery_days="avg(actual_delivery_days)",
                avg_carrier_transit_days="avg(carrier_transit_days)",
                late_rate=LATE_RATE,
                late_orders="count_if(is_late)",
            )
        )
        .selectExpr(
            "* EXCEPT (late_orders)",
            f"max(late_rate) OVER (PARTITION BY customer_state {prev_month_frame}) AS previous_late_rate",
            f"sum(late_orders) {national_window} / sum(delivered_orders) {national_window} AS national_late_rate",
        )
    )


def shipments(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per delivered order and seller, with the order's columns."""
    order_sellers = (
        order_lines.filter("seller_id IS NOT NULL")
        .select("order_id", "seller_id")
        .distinct()
    )
    return order_sellers.join(orders.filter(IS_DELIVERED_WITH_DATE), "order_id")


def delivery_lanes(
    order_lines: DataFrame, orders: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate distance, transit time and late rate per shipping lane (seller state to customer state).

    A long transit time relative to distance suggests a carrier problem rather than a geographic one.
    """
    origins = sellers.selectExpr(
        "seller_id", "state AS seller_state", "lat AS seller_lat", "lng AS seller_lng"
    )
    destinations = customers.selectExpr(
        "customer_id", "state AS customer_state", "lat", "lng"
    )
    return (
        shipments(order_lines, orders)
        .select("seller_id", "customer_id", "carrier_transit_days", "is_late")
        .join(destinations, "customer_id")
        .join(origins, "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            *named_columns(
                shipments="count(*)",
                avg_distance_km=f"avg({great_circle_km('seller_lat', 'seller_lng', 'lat', 'lng')})",
                avg_carrier_transit_days="avg(carrier_transit_days)",
                late_rate=LATE_RATE,
            )
        )
    )


def _with_percentiles(
    histogram: DataFrame, group_cols: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Add each group's nearest-rank percentiles to a histogram of ``days`` with counts in ``n``.

    Durations are whole days, so the histogram stays small at any volume and its percentiles are exact.
    """
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(n) OVER ({partition_by} ORDER BY days) AS covered",
        f"sum(n) OVER ({partition_by}) AS orders",
    )
    return cumulative_counts.selectExpr(
        "*",
        *(
            f"min(if(100 * covered >= {percentile} * orders, days, NULL)) OVER ({partition_by}) AS {name}"
            for name, percentile in percentiles.items()
        ),
    )


def promise_tuning(orders: DataFrame) -> DataFrame:
    """Compare estimated delivery days with the median and 90th percentile of actual days, per state."""
    histogram = (
        orders.filter(
            f"{IS_DELIVERED_WITH_DATE} AND actual_delivery_days IS NOT NULL AND estimated_delivery_days IS NOT NULL"
        )
        .groupBy(
            "customer_state",
            *named_columns(
                days="actual_delivery_days", promised="estimated_delivery_days"
            ),
        )
        .agg(*named_columns(n="count(*)"))
    )
    return (
        _with_percentiles(histogram, ["customer_state"], {"p50": 50, "p90": 90})
        .groupBy("customer_state", "orders")
        .agg(
            *named_columns(
                avg_estimated_days="sum(promised * n) / orders",
                median_days="min(p50)",
                p90_days="min(p90)",
                over_promised="sum(if(promised > p90, n, 0))",
            )
        )
        .selectExpr("*", "avg_estimated_days > p90_days AS can_tighten")
    )


def delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 of total delivery, seller handling and carrier transit days, per state."""
    measures = ["actual_delivery_days", "seller_handling_days", "carrier_transit_days"]
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    histogram = (
        orders.filter(IS_DELIVERED_WITH_DATE)
        .unpivot("customer_state", measures, "measure", "days")
        .filter("days IS NOT NULL")
        .groupBy("customer_state", "measure", "days")
        .agg(*named_columns(n="count(*)"))
    )
    return (
        _with_percentiles(histogram, ["customer_state", "measure"], percentiles)
        .filter("covered = orders")
        .select("customer_state", "measure", "orders", *percentiles)
    )
