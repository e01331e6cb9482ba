"""Schemas, keys and readers for the raw tables. Exported values are read as strings, without schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MAX_BATCH_BYTES = 16 * 2**30

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The columns of the nine full exports, spelled as in their headers.
EXPORT_COLUMNS = {
    "raw_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_sellers": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "raw_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_state",
    ),
    "raw_orders": ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS),
    "raw_order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "raw_order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "raw_order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "raw_category_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
}

# Primary key of each export, as declared by the source. Not enforced on load.
EXPORT_KEYS = {
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_order_reviews": ("review_id", "order_id"),
    "raw_products": ("product_id",),
    "raw_category_translation": ("product_category_name",),
}


def _string_schema(*columns: str) -> str:
    return ", ".join(f"{column} string" for column in columns)


# Schemas of the full exports and the three incremental feeds that arrive between exports.
RAW_SCHEMAS = {
    **{table: _string_schema(*columns) for table, columns in EXPORT_COLUMNS.items()},
    "raw_order_updates": (
        f"update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {_string_schema(*EXPORT_COLUMNS['raw_orders'])}"
    ),
    "raw_seller_exports": (
        f"seller_id string, exported_on date, {_string_schema('seller_zip_code_prefix', 'seller_city', 'seller_state')}"
    ),
    "raw_review_files": "file_name string, received_at timestamp_ntz, csv_text string",
}

_WHOLE_FILE_COLUMNS = (
    "_metadata.file_name",
    "cast(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
    "value AS csv_text",
)


def raw_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a raw table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from a folder of Parquet tables."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(data_dir, table))


def stream_raw(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a raw table from Parquet files as they arrive in ``input_dir``.

    Any backlog is processed in micro-batches of about ``max_batch_bytes``.
    """
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(input_dir)
    )


def read_review_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the small CSV files in ``input_dir`` as ``raw_review_files``, one row per file."""
    return spark.read.text(input_dir, wholetext=True).selectExpr(*_WHOLE_FILE_COLUMNS)


def stream_review_files(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream review files as they arrive, in the same format as :func:`read_review_files`."""
    files_df = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes).text(
        input_dir, wholetext=True
    )
    return files_df.selectExpr(*_WHOLE_FILE_COLUMNS)
