"""Constraint and expectation suites for each warehouse layer."""

from __future__ import annotations

from marketmill.functions.orders import (
    IS_DELIVERED,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    REVIEW_SCORES,
)
from marketmill.operators.marts import SEGMENT_RULES
from marketmill.quality.constraints import (
    Constraint,
    Severity,
    accepted_values,
    foreign_key,
    not_null,
    primary_key,
    row_rule,
    unique_combination,
)
from marketmill.quality.expectations import (
    Expectation,
    expect_between,
    expect_compound_unique,
    expect_in_set,
    expect_length,
    expect_not_null,
    expect_pair_greater,
    expect_row_count,
    expect_unique,
)
from marketmill.settings import DEFAULTS, Settings


def staging_constraints() -> list[Constraint]:
    """Return the key, referential integrity and accepted-value constraints for the staging views."""
    return [
        *primary_key("stg_customers", "customer_id"),
        not_null("stg_customers", "customer_unique_id"),
        not_null("stg_customers", "state"),
        *primary_key("stg_sellers", "seller_id"),
        *primary_key("stg_geolocation", "zip_code_prefix"),
        *primary_key("stg_products", "product_id"),
        not_null("stg_products", "category"),
        *primary_key("stg_orders", "order_id"),
        *foreign_key("stg_orders", "customer_id", "stg_customers"),
        accepted_values("stg_orders", "order_status", ORDER_STATUSES),
        not_null("stg_orders", "purchased_at"),
        unique_combination("stg_order_items", "order_id", "order_item_id"),
        *foreign_key("stg_order_items", "order_id", "stg_orders"),
        *foreign_key("stg_order_items", "product_id", "stg_products"),
        *foreign_key("stg_order_items", "seller_id", "stg_sellers"),
        not_null("stg_order_items", "price"),
        not_null("stg_order_payments", "order_id"),
        accepted_values("stg_order_payments", "payment_type", PAYMENT_TYPES),
        *primary_key("stg_order_reviews", "order_id"),
        accepted_values("stg_order_reviews", "review_score", REVIEW_SCORES),
    ]


def star_constraints() -> list[Constraint]:
    """Return the key and referential integrity constraints for the dimension and fact tables."""
    return [
        *primary_key("dim_date", "date_day"),
        *primary_key("dim_customers", "customer_id"),
        not_null("dim_customers", "customer_unique_id"),
        *primary_key("dim_sellers", "seller_id"),
        *primary_key("dim_products", "product_id"),
        not_null("dim_products", "category"),
        unique_combination("fact_order_items", "order_id", "order_item_id"),
        *foreign_key("fact_order_items", "order_id", "fact_orders"),
        *foreign_key("fact_order_items", "product_id", "dim_products"),
        *foreign_key("fact_order_items", "seller_id", "dim_sellers"),
        *foreign_key("fact_order_items", "customer_id", "dim_customers"),
        *foreign_key("fact_order_items", "purchase_date", "dim_date", "date_day"),
        not_null("fact_order_items", "total_item_value"),
        *primary_key("fact_orders", "order_id"),
        *foreign_key("fact_orders", "customer_id", "dim_customers"),
        not_null("fact_orders", "order_status"),
        not_null("fact_orders", "purchase_date"),
    ]


def mart_constraints() -> list[Constraint]:
    """Return the constraints that validate the grain of each mart."""
    return [
        *primary_key("customer_metrics", "customer_unique_id"),
        not_null("customer_metrics", "lifetime_value"),
        accepted_values("customer_metrics", "customer_segment", SEGMENT_RULES),
        *primary_key("monthly_sales", "month_start"),
        unique_combination("top_products_monthly", "month_start", "product_id"),
        not_null("top_products_monthly", "revenue_rank"),
        unique_combination(
            "category_region_sales", "month_start", "category", "customer_state"
        ),
        *primary_key("delivery_performance_by_state", "customer_state"),
        *primary_key("seller_performance", "seller_id"),
    ]


def order_rules() -> list[Constraint]:
    """Return the row-level rules for orders.

    The status can be updated before the carrier's scan arrives, so a missing delivery date only warns.
    """
    return [
        row_rule(
            "fact_orders",
            "non_negative_money",
            "least(order_total_value, gross_merchandise_value, freight_value) < 0",
        ),
        row_rule(
            "fact_orders",
            "delivery_after_purchase",
            "delivered_to_customer_at < purchased_at",
        ),
        row_rule(
            "fact_orders",
            "delivered_has_date",
            f"{IS_DELIVERED} AND delivered_to_customer_at IS NULL",
        ).graded(Severity(error_above=20, warn_only=True)),
    ]


def payment_reconciliation_rule(settings: Settings = DEFAULTS) -> Constraint:
    """Require payments to match delivered order totals. Vouchers and refunds cause mismatches, so this only warns."""
    mismatch_sql = f"{IS_DELIVERED} AND abs(payment_value - order_total_value) > {settings.payment_tolerance}"
    return row_rule("fact_orders", "payments_reconcile", mismatch_sql).graded(
        Severity(error_above=1000, warn_only=True)
    )


def business_rules(settings: Settings = DEFAULTS) -> list[Constraint]:
    """Return the business rules for orders, payments and product rankings."""
    out_of_bounds = f"revenue_rank NOT BETWEEN 1 AND {settings.top_products}"
    return [
        *order_rules(),
        payment_reconciliation_rule(settings),
        row_rule("top_products_monthly", "rank_bounds", out_of_bounds),
    ]


def all_constraints(settings: Settings = DEFAULTS) -> list[Constraint]:
    return (
        staging_constraints()
        + star_constraints()
        + mart_constraints()
        + business_rules(settings)
    )


def fact_expectations(settings: Settings = DEFAULTS) -> list[Expectation]:
    """Return the range, completeness, uniqueness and row count expectations for the two fact tables."""
    orders = "fact_orders"
    order_items = "fact_order_items"
    return [
        expect_unique(orders, "order_id"),
        *(
            expect_not_null(orders, column)
            for column in ("order_id", "customer_id", "purchased_at")
        ),
        expect_not_null(orders, "delivered_to_customer_at", mostly=0.95),
        expect_in_set(orders, "order_status", ORDER_STATUSES),
        expect_between(orders, "order_total_value", 0),
        expect_between(orders, "review_score", min(REVIEW_SCORES), max(REVIEW_SCORES)),
        expect_between(orders, "actual_delivery_days", 0, 250),
        expect_row_count(orders, settings.min_orders, settings.max_orders),
        expect_compound_unique(order_items, "order_id", "order_item_id"),
        *(
            expect_not_null(order_items, column)
            for column in ("product_id", "seller_id")
        ),
        expect_between(order_items, "price", 0, strict_low=True),
        expect_between(order_items, "freight_value", 0),
        expect_pair_greater(order_items, "total_item_value", "price", or_equal=True),
    ]


def dimension_mart_expectations(settings: Settings = DEFAULTS) -> list[Expectation]:
    """Return key and range expectations for the customer and product dimensions and the monthly and customer marts."""
    return [
        expect_unique("dim_customers", "customer_id"),
        expect_not_null("dim_customers", "customer_unique_id"),
        expect_length("dim_customers", "state", 2),
        expect_between(
            "dim_customers",
            "lat",
            settings.bounds.south,
            settings.bounds.north,
            mostly=0.99,
        ),
        expect_unique("dim_products", "product_id"),
        expect_not_null("dim_products", "category"),
        expect_unique("monthly_sales", "month_start"),
        expect_between("monthly_sales", "total_revenue", 0),
        expect_between("monthly_sales", "late_delivery_rate", 0, 1),
        expect_unique("customer_metrics", "customer_unique_id"),
        expect_in_set("customer_metrics", "customer_segment", SEGMENT_RULES),
        expect_between("customer_metrics", "order_count", 1),
    ]


def all_expectations(settings: Settings = DEFAULTS) -> list[Expectation]:
    return fact_expectations(settings) + dimension_mart_expectations(settings)
