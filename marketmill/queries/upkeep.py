"""Incremental load jobs for data that arrives between full exports, run in scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.money import cast_money_to_double
from marketmill.functions.sql import literal, is_in
from marketmill.operators import review_files
from marketmill.plans import intake
from marketmill.plans.incremental import MonthlySales, SellerHistory, StoredOrders
from marketmill.plans.models import Models
from marketmill.sources.raw import read_raw
from marketmill.sources.scratch import create_scratch_folder


def review_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review files and return every stored record with status ``loaded`` or ``ragged`` (quarantined)."""
    tables = intake.load_review_files(
        read_raw(spark, data_dir, "raw_review_files"), create_scratch_folder(spark)
    )
    lineage_columns = ["_source_file AS file_name", "record_number"]
    loaded_df = tables.accepted.read().selectExpr(
        *lineage_columns, "'loaded' AS status", *review_files.REVIEW_FIELDS
    )
    quarantined_df = tables.quarantine.read().selectExpr(
        *lineage_columns, "'ragged' AS status"
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def review_files_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header layouts of the review files and how each differs from the expected header."""
    return review_files.header_drift(read_raw(spark, data_dir, "raw_review_files"))


def order_updates_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order update feed and return the validation result and occurrence count of each stored update."""
    tables = intake.ingest_order_updates(
        read_raw(spark, data_dir, "raw_order_updates"), create_scratch_folder(spark)
    )
    accepted_df = tables.accepted.read().selectExpr(
        "update_id", "order_id", "'accepted' AS verdict", "copies"
    )
    return accepted_df.union(tables.quarantine.read().select(*accepted_df.columns))


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported orders, upsert the order updates, and return each order with its merge action."""
    models = Models.from_folder(spark, data_dir)
    orders_table = StoredOrders(spark, create_scratch_folder(spark))
    orders_table.replace(models.stg_orders)
    actions_df = orders_table.merge_feed(models.raw("raw_order_updates"))
    return (
        orders_table.read()
        .join(actions_df, "order_id", "left")
        .fillna({"action": "kept"})
    )


def monthly_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact and monthly mart, merge order updates, and return the mart with refreshed months flagged."""
    models = Models.from_folder(spark, data_dir)
    tables = MonthlySales(spark, create_scratch_folder(spark))
    tables.replace(models.fact_orders)
    refreshed_months = tables.merge_feed(models.raw("raw_order_updates"), models)
    return cast_money_to_double(
        tables.mart.read().selectExpr(
            "*", f"{is_in('month_start', refreshed_months)} IS TRUE AS refreshed"
        )
    )


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller address history from earlier exports, merge in the latest export, and return the result."""
    exports_df = read_raw(spark, data_dir, "raw_seller_exports")
    latest_export_date = literal(exports_df.selectExpr("max(exported_on)").first()[0])
    history_table = SellerHistory(spark, create_scratch_folder(spark))
    history_table.merge_exports(
        exports_df.filter(f"exported_on < {latest_export_date}")
    )
    history_table.merge_exports(
        exports_df.filter(f"exported_on = {latest_export_date}")
    )
    return history_table.read()
