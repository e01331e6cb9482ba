"""Staging layer: typed, cleaned views of the raw string data.

Invalid rows are retained so the quality checks can report them; only malformed numbers and timestamps fail a
job. Each model is defined once in SQL and exposed as both a DataFrame function and a catalog view.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketmill.functions.parsing import (
    clean_label,
    clean_state,
    clean_zip,
    parse_int,
    parse_money,
    parse_number,
    parse_timestamp,
)
from marketmill.functions.sql import evaluate_once, named_columns, nulls_last
from marketmill.settings import DEFAULTS, BoundingBox


def address_columns(prefix: str) -> tuple[str, ...]:
    """Return SQL expressions that clean the address columns with the given prefix, ``customer`` or ``seller``."""
    return (
        f"{clean_zip(prefix + '_zip_code_prefix')} AS zip_code_prefix",
        f"{clean_label(prefix + '_city')} AS city",
        f"{clean_state(prefix + '_state')} AS state",
    )


CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", *address_columns("customer"))
SELLER_COLUMNS = ("seller_id", *address_columns("seller"))
POINT_COLUMNS = (
    f"{clean_zip('geolocation_zip_code_prefix')} AS zip_code_prefix",
    f"{parse_number('geolocation_lat')} AS lat",
    f"{parse_number('geolocation_lng')} AS lng",
    f"{clean_state('geolocation_state')} AS state",
)
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    f"{clean_label('order_status')} AS order_status",
    f"{parse_timestamp('order_purchase_timestamp')} AS purchased_at",
    f"{parse_timestamp('order_approved_at')} AS approved_at",
    f"{parse_timestamp('order_delivered_carrier_date')} AS delivered_to_carrier_at",
    f"{parse_timestamp('order_delivered_customer_date')} AS delivered_to_customer_at",
    f"{parse_timestamp('order_estimated_delivery_date')} AS estimated_delivery_at",
)
LINE_COLUMNS = (
    "order_id",
    f"{parse_int('order_item_id')} AS order_item_id",
    "product_id",
    "seller_id",
    f"{parse_timestamp('shipping_limit_date')} AS shipping_limit_at",
    f"{parse_money('price')} AS price",
    f"{parse_money('freight_value')} AS freight_value",
)
PAYMENT_COLUMNS = (
    "order_id",
    f"{parse_int('payment_sequential')} AS payment_sequential",
    f"{clean_label('payment_type')} AS payment_type",
    f"{parse_int('payment_installments')} AS payment_installments",
    f"{parse_money('payment_value')} AS payment_value",
)
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    f"{parse_int('review_score')} AS review_score",
    "review_comment_title",
    "review_comment_message",
    f"{parse_timestamp('review_creation_date')} AS review_created_at",
    f"{parse_timestamp('review_answer_timestamp')} AS review_answered_at",
)


def _select_sql(columns: Sequence[str], source: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {source}"


def _points_sql(source: str, bounds: BoundingBox) -> str:
    in_bounds = f"lat BETWEEN {bounds.south} AND {bounds.north} AND lng BETWEEN {bounds.west} AND {bounds.east}"
    return f"SELECT * FROM (SELECT {evaluate_once(POINT_COLUMNS)} FROM {source}) WHERE {in_bounds}"


def _centroids_sql(source: str, bounds: BoundingBox) -> str:
    # Computing min(state) directly on the samples would force a sort aggregate on the largest table.
    # Pre-aggregating by prefix and state uses a hash aggregate and leaves only a few rows per prefix to sort.
    return f"""
        SELECT zip_code_prefix, sum(lat_sum) / sum(samples) AS lat, sum(lng_sum) / sum(samples) AS lng,
               min(state) AS state, sum(samples) AS sample_count
        FROM (
            SELECT zip_code_prefix, state, count(*) AS samples, sum(lat) AS lat_sum, sum(lng) AS lng_sum
            FROM ({_points_sql(source, bounds)})
            GROUP BY zip_code_prefix, state
        )
        GROUP BY zip_code_prefix
    """


def _latest_reviews_sql(source: str) -> str:
    # Spark also applies the window group limit before the shuffle, so orders with many reviews don't cause skew.
    return f"""
        SELECT * EXCEPT (preference)
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY order_id
                ORDER BY review_answered_at DESC NULLS LAST, review_id NULLS LAST, review_score NULLS LAST,
                    review_created_at NULLS LAST, review_comment_title NULLS LAST, review_comment_message NULLS LAST
            ) AS preference
            FROM {source}
        )
        WHERE preference = 1
    """


def _products_sql(products_table: str, translation_table: str) -> str:
    return f"""
        SELECT *, product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
        FROM (
            SELECT product_id,
                   product_category_name AS category_pt,
                   coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
                   {parse_int('product_name_lenght')} AS product_name_length,
                   {parse_int('product_description_lenght')} AS product_description_length,
                   {parse_int('product_photos_qty')} AS product_photos_qty,
                   {parse_number('product_weight_g')} AS product_weight_g,
                   {parse_number('product_length_cm')} AS product_length_cm,
                   {parse_number('product_height_cm')} AS product_height_cm,
                   {parse_number('product_width_cm')} AS product_width_cm
            FROM {products_table} LEFT JOIN {translation_table} USING (product_category_name)
        )
    """


def view_definitions(
    raw_tables: Mapping[str, str], bounds: BoundingBox = DEFAULTS.bounds
) -> dict[str, str]:
    """Return the SQL for the eight staging views, given the SQL identifier of each raw table."""
    return {
        "stg_customers": _select_sql(CUSTOMER_COLUMNS, raw_tables["raw_customers"]),
        "stg_sellers": _select_sql(SELLER_COLUMNS, raw_tables["raw_sellers"]),
        "stg_geolocation": _centroids_sql(raw_tables["raw_geolocation"], bounds),
        "stg_orders": _select_sql(ORDER_COLUMNS, raw_tables["raw_orders"]),
        "stg_order_items": _select_sql(LINE_COLUMNS, raw_tables["raw_order_items"]),
        "stg_order_payments": _select_sql(
            PAYMENT_COLUMNS, raw_tables["raw_order_payments"]
        ),
        "stg_order_reviews": _latest_reviews_sql(
            f"({_select_sql(REVIEW_COLUMNS, raw_tables['raw_order_reviews'])})"
        ),
        "stg_products": _products_sql(
            raw_tables["raw_products"], raw_tables["raw_category_translation"]
        ),
    }


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Clean customer addresses. There is one record per order; ``customer_unique_id`` identifies the person."""
    return raw_customers.selectExpr(*CUSTOMER_COLUMNS)


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Clean seller addresses."""
    return raw_sellers.selectExpr(*SELLER_COLUMNS)


def filter_points_in_bounds(
    raw_geolocation: DataFrame, bounds: BoundingBox = DEFAULTS.bounds
) -> DataFrame:
    """Parse the coordinate samples and keep those within ``bounds``."""
    return raw_geolocation.sparkSession.sql(
        _points_sql("{samples}", bounds), samples=raw_geolocation
    )


def stg_geolocation(
    raw_geolocation: DataFrame, bounds: BoundingBox = DEFAULTS.bounds
) -> DataFrame:
    """Compute one centroid per zip prefix from the coordinate samples within ``bounds``, including duplicates."""
    return raw_geolocation.sparkSession.sql(
        _centroids_sql("{samples}", bounds), samples=raw_geolocation
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Normalise the order status and parse the five lifecycle timestamps."""
    return raw_orders.selectExpr(*ORDER_COLUMNS)


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Parse order items into typed columns. Each row is one unit; there is no quantity column."""
    return raw_order_items.selectExpr(*LINE_COLUMNS)


def stg_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    """Parse payments into typed columns and normalise the payment type."""
    return raw_order_payments.selectExpr(*PAYMENT_COLUMNS)


def parse_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Parse reviews into typed columns without deduplicating them."""
    return raw_order_reviews.selectExpr(*REVIEW_COLUMNS)


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate parsed reviews to the most recently answered per order, breaking ties on the remaining columns."""
    return reviews.sparkSession.sql(_latest_reviews_sql("{reviews}"), reviews=reviews)


def stg_order_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Parse reviews and keep the most recently answered one per order."""
    return get_latest_reviews(parse_reviews(raw_order_reviews))


def review_scores(reviews: DataFrame) -> DataFrame:
    """Return the same ``order_id`` and ``review_score`` as :func:`get_latest_reviews`, without reading comments.

    The comment columns only break ties between reviews with equal scores, and account for most of the table's size.
    """
    latest_first = "(TIMESTAMP_NTZ'1970-01-01 00:00:00' - review_answered_at)"
    latest_review = (
        f"min(struct({nulls_last(latest_first, 'review_id', 'review_score')}))"
    )
    return reviews.groupBy("order_id").agg(
        *named_columns(review_score=f"{latest_review}.review_score")
    )


def force_full_parse(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage order items, payments and review scores, parsing every number and timestamp to detect malformed values.

    Spark would otherwise prune the columns and rows that no fact table needs, such as a review without an order.
    """
    non_comment_columns = (
        column for column in REVIEW_COLUMNS if not column.startswith("review_comment")
    )
    return {
        "stg_order_items": raw_tables["raw_order_items"].selectExpr(
            evaluate_once(LINE_COLUMNS)
        ),
        "stg_order_payments": raw_tables["raw_order_payments"].selectExpr(
            evaluate_once(PAYMENT_COLUMNS)
        ),
        "review_scores": review_scores(
            raw_tables["raw_order_reviews"].selectExpr(
                evaluate_once(non_comment_columns)
            )
        ),
    }


def stg_products(
    raw_products: DataFrame, raw_category_translation: DataFrame
) -> DataFrame:
    """Parse products, adding volume and the English category, which falls back to the original, then ``unknown``."""
    return raw_products.sparkSession.sql(
        _products_sql("{products}", "{translation}"),
        products=raw_products,
        translation=raw_category_translation,
    )
