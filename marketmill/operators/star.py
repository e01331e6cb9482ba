"""Star schema: four dimensions and two fact tables, at order item and order grain.

Joins have no broadcast hints because every dimension except the date dimension grows with the business. Spark
broadcasts a join side when its runtime size allows, and otherwise splits skewed partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.money import MONEY_TYPE, total
from marketmill.functions.orders import DELIVERY_MEASURES
from marketmill.functions.sql import literal, named_columns
from marketmill.settings import DEFAULTS

ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_state",
    "order_status",
    "purchased_at",
    "purchase_date",
    "approved_at",
    "delivered_to_carrier_at",
    "delivered_to_customer_at",
    "estimated_delivery_at",
    "item_count",
    "gross_merchandise_value",
    "freight_value",
    "order_total_value",
    "payment_value",
    "max_installments",
    "primary_payment_type",
    "review_score",
    *DELIVERY_MEASURES,
)

_LINE_TOTALS = {
    "item_count": "count(*)",
    "gross_merchandise_value": total("price"),
    "freight_value": total("freight_value"),
    "order_total_value": total("price + freight_value"),
}


def _with_coordinates(addresses: DataFrame, centroids: DataFrame) -> DataFrame:
    coordinates = centroids.select("zip_code_prefix", "lat", "lng")
    return addresses.join(coordinates, "zip_code_prefix", "left").selectExpr(
        *addresses.columns, "lat", "lng"
    )


def dim_customers(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Enrich staged customers with their zip prefix centroid, where available."""
    return _with_coordinates(customers, centroids)


def dim_sellers(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Enrich staged sellers with their zip prefix centroid, where available."""
    return _with_coordinates(sellers, centroids)


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension from staged products, keeping volume and dropping length, height and width."""
    return products.selectExpr(
        "product_id",
        "category",
        "* EXCEPT (product_id, category, product_length_cm, product_height_cm, product_width_cm)",
    )


def dim_date(
    spark: SparkSession,
    start: date = DEFAULTS.calendar_start,
    end: date = DEFAULTS.calendar_end,
) -> DataFrame:
    """Generate one row per day from ``start`` (inclusive) to ``end`` (exclusive). Weeks start on Monday."""
    offsets = spark.range(0, (end - start).days, numPartitions=1)
    return offsets.selectExpr(
        f"date_add({literal(start)}, int(id)) AS date_day"
    ).selectExpr(
        "date_day",
        "year(date_day) AS year",
        "quarter(date_day) AS quarter",
        "month(date_day) AS month",
        "trunc(date_day, 'month') AS month_start",
        "day(date_day) AS day_of_month",
        "trunc(date_day, 'week') AS week_start",
    )


def fact_order_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join order items to orders of any status, adding the customer ID, purchase date and order status."""
    order_headers = orders.selectExpr(
        "order_id", "customer_id", "date(purchased_at) AS purchase_date", "order_status"
    )
    return order_items.join(order_headers, "order_id").selectExpr(
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        "purchase_date",
        "order_status",
        "shipping_limit_at",
        "price",
        "freight_value",
        f"cast(price + freight_value AS {MONEY_TYPE}) AS total_item_value",
    )


def order_item_rollup(order_items: DataFrame) -> DataFrame:
    """Aggregate the item count and the merchandise, freight and total values per order."""
    return order_items.groupBy("order_id").agg(*named_columns(**_LINE_TOTALS))


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Aggregate the amount paid, maximum instalment count and alphabetically first payment type per order."""
    return payments.groupBy("order_id").agg(
        *named_columns(
            payment_value=total("payment_value"),
            max_installments="max(payment_installments)",
            primary_payment_type="min(payment_type)",
        )
    )


def with_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_unique_id`` and ``customer_state`` by joining on ``customer_id``. Unmatched rows get nulls."""
    customer_lookup = customers.selectExpr(
        "customer_id", "customer_unique_id", "state AS customer_state"
    )
    return df.join(customer_lookup, "customer_id", "left")


def with_category(df: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Add ``category`` by joining on ``product_id``. With ``how="inner"``, unmatched rows are dropped."""
    return df.join(products.select("product_id", "category"), "product_id", how)


def with_delivery_measures(orders: DataFrame) -> DataFrame:
    """Add the purchase date, the six durations in days and ``is_late`` to staged orders."""
    return orders.select(
        "*", *named_columns(purchase_date="date(purchased_at)", **DELIVERY_MEASURES)
    )


def order_delivery_measures(orders: DataFrame) -> DataFrame:
    """Return each order's delivery stage durations in days, and whether it arrived later than estimated."""
    return orders.select("order_id", *named_columns(**DELIVERY_MEASURES))


def with_order_measures(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add item totals, payment totals, the review score and delivery measures to staged orders.

    Items and payments are pre-aggregated to one row per order, which avoids join fan-out and lets all three
    joins share one partitioning. Spark eliminates any of these joins whose columns a query doesn't use.
    """
    joined = (
        orders.join(order_item_rollup(order_items), "order_id", "left")
        .join(order_payment_rollup(payments), "order_id", "left")
        .join(reviews.select("order_id", "review_score"), "order_id", "left")
    )
    zero_filled_totals = (
        f"coalesce({column}, 0) AS {column}" for column in _LINE_TOTALS
    )
    return with_delivery_measures(
        joined.selectExpr(f"* EXCEPT ({', '.join(_LINE_TOTALS)})", *zero_filled_totals)
    )


def fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    order_items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build one row per order of any status. Missing item totals default to 0; missing payment totals stay null."""
    return with_order_measures(
        with_customer(orders, customers), order_items, payments, reviews
    ).selectExpr(*ORDER_FACT_COLUMNS)


def star_revenue(
    order_items: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Sum merchandise revenue by month, category and state for items of any status that match all three dimensions."""
    return (
        with_category(order_items, products, "inner")
        .join(
            calendar.selectExpr("date_day AS purchase_date", "month_start"),
            "purchase_date",
        )
        .join(customers.select("customer_id", "state"), "customer_id")
        .groupBy("month_start", "category", "state")
        .agg(*named_columns(revenue="sum(price)"))
    )
