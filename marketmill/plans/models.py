"""The lineage of the warehouse: which model is made from which."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.sql import named_columns
from marketmill.operators import marts, staging, star
from marketmill.session import run_concurrently, apply_session_defaults
from marketmill.settings import DEFAULTS, Settings
from marketmill.sources.raw import RAW_SCHEMAS, read_raw
from marketmill.sources.scratch import materialize

STAGING_VIEWS = (
    "stg_customers",
    "stg_sellers",
    "stg_geolocation",
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
    "stg_products",
)
STAR_TABLES = (
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "dim_date",
    "fact_order_items",
    "fact_orders",
)

# The marts, and the star tables that each of them reads.
STORED_INPUTS = {
    "monthly_sales": ("fact_orders",),
    "top_products_monthly": ("fact_order_items", "dim_products"),
    "category_region_sales": ("fact_order_items", "dim_products"),
    "customer_metrics": ("fact_orders",),
    "seller_performance": ("fact_order_items", "fact_orders"),
    "delivery_performance_by_state": ("fact_orders",),
}
MART_TABLES = tuple(STORED_INPUTS)
ANALYTICS_TABLES = STAR_TABLES + MART_TABLES


def _model(define: Callable[[Models], DataFrame]) -> property:
    """A model is its stored table if it has one; otherwise it is defined once, even when threads ask together."""
    name = define.__name__

    @wraps(define)
    def get(self: Models) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        with self._locks.setdefault(name, Lock()):
            if name not in self._defined:
                self._defined[name] = define(self)
            return self._defined[name]

    return property(get)


class Models:
    """Every model as a DataFrame, computed from the raw tables unless a stored table stands in for it."""

    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        settings: Settings = DEFAULTS,
        stored: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = apply_session_defaults(spark)
        self.raw = raw
        self.settings = settings
        self.stored = dict(stored or {})
        self._defined: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Models:
        """The models over a folder that holds each raw table as ``<table>.parquet``."""
        return cls(spark, partial(read_raw, spark, data_dir), settings)

    def table(self, name: str) -> DataFrame:
        """A raw table or a model, by name."""
        return self.raw(name) if name in RAW_SCHEMAS else getattr(self, name)

    def together(self, *names: str) -> list[DataFrame]:
        """Several models at once. Those that need a job to be defined run side by side."""
        return list(run_concurrently(self.spark, self.table, names).values())

    def using(self, **stand_ins: DataFrame) -> Models:
        """Define these models by the given DataFrames, before anything is derived from them."""
        self._defined.update(stand_ins)
        return self

    def store(self, *names: str) -> Models:
        """Compute these models side by side into scratch space, so that their readers share the work."""
        self.stored.update(
            run_concurrently(
                self.spark, lambda name: materialize(self.table(name)), names
            )
        )
        return self

    @_model
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("raw_customers"))

    @_model
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw("raw_sellers"))

    @_model
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(
            self.raw("raw_geolocation"), self.settings.bounds
        )

    @_model
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("raw_orders"))

    @_model
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw("raw_order_items"))

    @_model
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw("raw_order_payments"))

    @_model
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw("raw_order_reviews"))

    @_model
    def stg_products(self) -> DataFrame:
        return staging.stg_products(
            self.raw("raw_products"), self.raw("raw_category_translation")
        )

    @_model
    def review_scores(self) -> DataFrame:
        return staging.review_scores(
            staging.parse_reviews(self.raw("raw_order_reviews"))
        )

    @_model
    def zip_centroids(self) -> DataFrame:
        """Stored, so that the largest table is read once for both dimensions and is joined by its reduced size."""
        return materialize(self.stg_geolocation.select("zip_code_prefix", "lat", "lng"))

    @_model
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.stg_customers, self.zip_centroids)

    @_model
    def dim_sellers(self) -> DataFrame:
        return star.dim_sellers(self.stg_sellers, self.zip_centroids)

    @_model
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.stg_products)

    @_model
    def dim_date(self) -> DataFrame:
        return star.dim_date(
            self.spark, self.settings.calendar_start, self.settings.calendar_end
        )

    @_model
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.stg_order_items, self.stg_orders)

    @_model
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(
            self.stg_orders,
            self.stg_customers,
            self.stg_order_items,
            self.stg_order_payments,
            self.review_scores,
        )

    @_model
    def order_measures(self) -> DataFrame:
        """The order fact for readers that need no buyer, which spares them a join unless the fact is stored."""
        if "fact_orders" in self.stored:
            return self.fact_orders
        return star.with_order_measures(
            self.stg_orders,
            self.stg_order_items,
            self.stg_order_payments,
            self.review_scores,
        )

    @_model
    def order_lines(self) -> DataFrame:
        """The lines for readers that join them to orders themselves."""
        return (
            self.fact_order_items
            if "fact_order_items" in self.stored
            else self.stg_order_items
        )

    @_model
    def monthly_sales(self) -> DataFrame:
        return marts.monthly_sales(self.fact_orders)

    @_model
    def monthly_totals(self) -> DataFrame:
        """The monthly mart for readers that need no count of buyers."""
        if "monthly_sales" in self.stored:
            return self.monthly_sales
        return marts.monthly_sales(self.order_measures, count_buyers=False)

    @_model
    def top_products_monthly(self) -> DataFrame:
        return marts.top_products_monthly(
            self.fact_order_items, self.dim_products, self.settings.top_products
        )

    @_model
    def category_region_sales(self) -> DataFrame:
        return marts.category_region_sales(
            self.fact_order_items, self.dim_products, self.stg_customers
        )

    @_model
    def category_state_revenue(self) -> DataFrame:
        """The category mart summed over all months. Stored, because rankings read it by category and by state."""
        return materialize(
            self.category_region_sales.groupBy("category", "customer_state").agg(
                *named_columns(revenue="sum(revenue)")
            )
        )

    @_model
    def customer_lifetime_value(self) -> DataFrame:
        return marts.customer_lifetime_value(self.fact_orders)

    @_model
    def customer_metrics(self) -> DataFrame:
        return marts.customer_metrics(self.customer_lifetime_value)

    @_model
    def customer_segments(self) -> DataFrame:
        """The customer mart for readers that need only spend and segment, which spares them the reviews."""
        if "customer_metrics" in self.stored:
            return self.customer_metrics
        return marts.customer_metrics(
            self.customer_lifetime_value.select(
                "customer_unique_id",
                "state",
                "order_count",
                "lifetime_value",
                "last_purchase_date",
            )
        )

    @_model
    def seller_performance(self) -> DataFrame:
        return marts.seller_performance(
            self.order_lines, self.order_measures, self.stg_sellers
        )

    @_model
    def delivery_performance_by_state(self) -> DataFrame:
        return marts.delivery_performance_by_state(self.fact_orders)
