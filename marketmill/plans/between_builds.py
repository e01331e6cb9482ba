"""Batch and streaming feed jobs for a warehouse. Each stores its tables in its own directory under ``feeds_path``."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketmill.plans import intake
from marketmill.plans.build import publish_merged_sales, load_published_models
from marketmill.plans.incremental import MonthlySales, SellerHistory, StoredOrders
from marketmill.sources.raw import (
    RAW_SCHEMAS,
    read_review_files,
    stream_raw,
    stream_review_files,
)
from marketmill.sources.warehouse import Warehouse
from marketmill.streaming.job import StreamJob
from marketmill.streaming.orders import DeliveryMonitor, OrderState, StatusCounts
from marketmill.streaming.reviews import ReviewUpsert
from marketmill.streaming.sales import CategorySales, PaymentReconciliation


def _read_raw_table(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def merge_order_updates(warehouse: Warehouse, path: str) -> DataFrame:
    """Validate a batch of order updates, merge it into the orders, order fact and monthly mart, and return the mart.

    The merged tables are initialised from the published build and reset with each new build. The mart is published
    as ``merged_monthly_sales``, while ``monthly_sales`` stays consistent with the rest of the build.
    """
    spark = warehouse.spark
    feed_path = f"{warehouse.feeds_path}/order-updates"
    updates = _read_raw_table(warehouse, "raw_order_updates", path)
    models = load_published_models(warehouse)
    intake.ingest_order_updates(updates, feed_path)
    build_path = f"{feed_path}/build-{warehouse.analytics.released()}"
    orders = StoredOrders(spark, f"{build_path}/orders")
    sales = MonthlySales(spark, f"{build_path}/sales")
    if not sales.mart.exists():
        orders.replace(models.stg_orders)
        sales.replace(models.fact_orders)
    orders.merge_feed(updates)
    sales.merge_feed(updates, models)
    return publish_merged_sales(warehouse, sales.mart.read())


def merge_seller_exports(warehouse: Warehouse, path: str) -> DataFrame:
    """Merge seller exports into the address history and return the updated history."""
    history = SellerHistory(warehouse.spark, f"{warehouse.feeds_path}/seller-exports")
    history.merge_exports(_read_raw_table(warehouse, "raw_seller_exports", path))
    return history.read()


def merge_review_files(warehouse: Warehouse, path: str) -> DataFrame:
    """Ingest a directory of review CSV files and return all malformed records quarantined so far."""
    files = read_review_files(warehouse.spark, path)
    return intake.load_review_files(
        files, f"{warehouse.feeds_path}/review-files"
    ).quarantine.read()


MERGE_JOBS: dict[str, Callable[[Warehouse, str], DataFrame]] = {
    "order-updates": merge_order_updates,
    "seller-exports": merge_seller_exports,
    "review-files": merge_review_files,
}


class StreamSpec(NamedTuple):
    """A streaming job with its streaming inputs (raw tables) and static inputs (warehouse tables)."""

    job: type[StreamJob]
    streamed: tuple[str, ...]
    static: tuple[str, ...] = ()


STREAMS = {
    "order-state": StreamSpec(OrderState, ("raw_order_updates",)),
    "status-counts": StreamSpec(StatusCounts, ("raw_order_updates",)),
    "delivery-monitor": StreamSpec(
        DeliveryMonitor, ("raw_order_updates",), ("dim_customers",)
    ),
    "category-sales": StreamSpec(
        CategorySales,
        ("raw_order_items",),
        ("fact_orders", "dim_products", "dim_customers"),
    ),
    "payment-match": StreamSpec(
        PaymentReconciliation, ("raw_order_items", "raw_order_payments")
    ),
    "review-upsert": StreamSpec(
        ReviewUpsert, ("raw_review_files",), ("stg_order_reviews",)
    ),
}


def start_stream(
    warehouse: Warehouse, name: str, input_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start one of :data:`STREAMS` on new files in ``<input_dir>/<raw table>`` (CSV for reviews, otherwise Parquet)."""
    spark, spec = warehouse.spark, STREAMS[name]

    def read_stream(table: str) -> DataFrame:
        path = f"{input_dir}/{table}"
        return (
            stream_review_files(spark, path)
            if table == "raw_review_files"
            else stream_raw(spark, path, table)
        )

    job = spec.job(spark, f"{warehouse.feeds_path}/{name}", trigger_interval)
    return job.start(
        *map(read_stream, spec.streamed), *map(warehouse.table, spec.static)
    )
