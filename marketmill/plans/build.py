"""Build the warehouse from the raw tables. Each table is built as soon as its dependencies are materialised."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.ids import compute_with_packed_ids
from marketmill.functions.sql import identifier
from marketmill.operators.staging import force_full_parse, view_definitions
from marketmill.plans.models import (
    ANALYTICS_TABLES,
    STAGING_VIEWS,
    STORED_INPUTS,
    Models,
)
from marketmill.quality.profiles import row_counts
from marketmill.session import run_concurrently
from marketmill.settings import DEFAULTS, Settings
from marketmill.sources.filesystem import Folder, input_digest
from marketmill.sources.raw import EXPORT_COLUMNS, raw_path
from marketmill.sources.scratch import create_literal_df
from marketmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILT, KEPT = "built", "kept"

# ID columns shuffled when building each table, excluding those used as tie-breakers.
_SHUFFLE_KEYS = {
    "fact_order_items": ("order_id", "customer_id", "product_id", "seller_id"),
    "fact_orders": ("order_id", "customer_id", "customer_unique_id"),
    "monthly_sales": ("customer_unique_id",),
    "top_products_monthly": ("order_id",),
    "category_region_sales": ("order_id", "customer_id", "product_id"),
    "seller_performance": ("order_id", "product_id", "seller_id"),
}


def loaded_table_names(warehouse: Warehouse) -> dict[str, str]:
    """Return the qualified SQL names of the raw tables loaded into the warehouse."""
    return {table: warehouse.raw.qualified(table) for table in EXPORT_COLUMNS}


def parquet_table_names(warehouse: Warehouse, data_dir: str) -> dict[str, str]:
    """Return SQL identifiers for querying the raw Parquet tables in ``data_dir`` directly, without loading them."""
    folder = Folder(warehouse.spark, data_dir)
    return {
        table: f"parquet.{identifier(raw_path(folder.uri, table))}"
        for table in EXPORT_COLUMNS
    }


def build_warehouse(
    warehouse: Warehouse,
    raw_tables: Mapping[str, str] | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> dict[str, str]:
    """Materialise the twelve analytics tables and publish them with the eight staging views.

    ``raw_tables`` maps each raw table to its SQL identifier and defaults to the tables loaded into the warehouse.
    A malformed number or timestamp fails the build, and a failed build leaves the previous one published. With
    ``resume``, the latest build continues and its completed tables are reused, unless a raw input file or a
    setting has changed since.

    Returns a mapping from table name to ``BUILT`` or ``KEPT``.
    """
    spark = warehouse.spark
    analytics_layer = warehouse.analytics
    raw_tables = raw_tables or loaded_table_names(warehouse)
    sources = run_concurrently(
        spark, lambda table: spark.table(raw_tables[table]), raw_tables
    )
    build_number = analytics_layer.begin(
        f"{run_concurrently(spark, lambda table: input_digest(sources[table]), raw_tables)}\n{settings}",
        resume,
    )
    models = Models(spark, sources.__getitem__, settings)
    statuses = dict.fromkeys(ANALYTICS_TABLES, BUILT)

    def build_table(name: str) -> DataFrame:
        if name not in _SHUFFLE_KEYS:
            return models.table(name)
        inputs = sources | {
            table: models.stored[table] for table in STORED_INPUTS.get(name, ())
        }
        return compute_with_packed_ids(
            inputs,
            _SHUFFLE_KEYS[name],
            partial(_build_fact_or_mart, spark, name, settings),
        )

    def materialise_table(name: str) -> None:
        table = analytics_layer.stored(name)
        if any(version.number == build_number for version in table.versions.in_force()):
            statuses[name], models.stored[name] = KEPT, table.read()
        else:
            models.stored[name] = table.replace(build_table(name), build_number)
        log.info("%s %s", statuses[name], name)

    run_concurrently(spark, materialise_table, ANALYTICS_TABLES, after=STORED_INPUTS)
    views_by_layer = {
        warehouse.staging: view_definitions(raw_tables, settings.bounds),
        analytics_layer: {},
    }
    run_concurrently(
        spark,
        lambda layer: layer.release(build_number, views_by_layer[layer]),
        views_by_layer,
    )
    if warehouse.merged.released() is not None:
        publish_merged_sales(warehouse, models.monthly_sales)
    return statuses


def _build_fact_or_mart(
    spark: SparkSession, name: str, settings: Settings, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Build a mart from the materialised tables in ``inputs``, or a fact table from the fully parsed raw tables."""
    if name in STORED_INPUTS:
        stored_tables = {table: inputs[table] for table in STORED_INPUTS[name]}
        return Models(spark, inputs.__getitem__, settings, stored_tables).table(name)
    return (
        Models(spark, inputs.__getitem__, settings)
        .using(**force_full_parse(inputs))
        .table(name)
    )


def publish_merged_sales(warehouse: Warehouse, mart: DataFrame) -> DataFrame:
    """Publish the monthly mart with the order feed merged into it, under the name ``merged_monthly_sales``."""
    build_number = warehouse.merged.begin(f"build {warehouse.analytics.released()}")
    published = warehouse.merged.stored("merged_monthly_sales").replace(
        mart, build_number
    )
    warehouse.merged.release(build_number)
    return published


def load_published_models(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> Models:
    """Return models backed by the warehouse's published tables."""
    stored_tables = {name: warehouse.table(name) for name in ANALYTICS_TABLES}
    return Models(
        warehouse.spark,
        warehouse.table,
        settings,
        stored_tables | {"stg_customers": stored_tables["dim_customers"]},
    )


def get_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row and column counts of every published staging view and analytics table."""

    def collect_stats(names: tuple[str, ...]) -> list[tuple]:
        published = run_concurrently(warehouse.spark, warehouse.table, names)
        layer_and_kind = (
            ("analytics", "table") if names == ANALYTICS_TABLES else ("staging", "view")
        )
        return [
            (name, *layer_and_kind, count, len(published[name].columns))
            for name, count in row_counts(published).items()
        ]

    # Views must be computed, so each gets its own job. The tables share one job that reads only their Parquet footers.
    stats = run_concurrently(
        warehouse.spark, collect_stats, [*zip(STAGING_VIEWS), ANALYTICS_TABLES]
    )
    schema = (
        "model string, layer string, kind string, row_count bigint, column_count int"
    )
    return create_literal_df(
        warehouse.spark, chain.from_iterable(stats.values()), schema
    )
