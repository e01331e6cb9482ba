"""Sketch-based approximations of the two most expensive computations: distinct buyers and quartile scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketmill.functions.money import to_cents
from marketmill.functions.sql import named_columns
from marketmill.operators.marts import (
    filter_active_with_month,
    with_recency,
    with_segment,
)
from marketmill.sources.scratch import materialize

# 2**14 HyperLogLog registers estimate distinct buyers with a standard error of 0.8 percent.
BUYER_SKETCH_BITS = 14
# The rank error of a quartile boundary is at most 1/10,000 of the customer count.
QUANTILE_ACCURACY = 10_000


def distinct_buyers(orders: DataFrame) -> DataFrame:
    """Count active orders and estimate distinct buyers by month and state, by month, by state and overall.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable: one sketch is built per month and
    state, then merged for the totals. No customer IDs are shuffled.
    """
    sketches = (
        filter_active_with_month(orders)
        .filter("customer_unique_id IS NOT NULL")
        .groupBy("month_start", "customer_state")
        .agg(
            *named_columns(
                n="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(customer_unique_id), {BUYER_SKETCH_BITS})",
            )
        )
    )
    return (
        sketches.cube("month_start", "customer_state")
        .agg(
            *named_columns(
                level="array('month_state', 'month', 'state', 'all')[grouping_id()]",
                orders="sum(n)",
                buyers="least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n))",
            )
        )
        .select("level", "month_start", "customer_state", "orders", "buyers")
    )


def customer_segments(lifetime_values: DataFrame) -> DataFrame:
    """Segment customers by approximate quartile boundaries, excluding those with no ID or last purchase date.

    This avoids a sort. Customers with equal values get equal scores, so the quartiles may differ in size.
    """
    materialized = materialize(
        lifetime_values.select(
            "customer_unique_id", "order_count", "lifetime_value", "last_purchase_date"
        )
    )
    customers = with_recency(materialized).filter(
        "customer_unique_id IS NOT NULL AND last_purchase_date IS NOT NULL"
    )
    score_inputs = {
        "r_score": "unix_date(last_purchase_date)",
        "m_score": to_cents("lifetime_value"),
    }
    quartile_exprs = [
        f"percentile_approx({expr}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS {score_col}"
        for score_col, expr in score_inputs.items()
    ]
    score_exprs = {
        score_col: " + ".join(
            [
                "1",
                *(
                    f"int({expr} > limits.{score_col}[{quartile}])"
                    for quartile in range(3)
                ),
            ]
        )
        for score_col, expr in score_inputs.items()
    }
    return with_segment(
        customers.withColumn(
            "limits",
            customers.selectExpr(f"struct({', '.join(quartile_exprs)})").scalar(),
        ).select(
            "customer_unique_id",
            "order_count",
            "lifetime_value",
            "recency_days",
            *named_columns(**score_exprs),
        )
    )
