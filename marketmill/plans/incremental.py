"""Incrementally update stored tables between full builds, writing only what has changed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.sql import is_in
from marketmill.operators import feed, history, marts, star
from marketmill.operators.joins import prefilter_lookup
from marketmill.plans.layout import (
    MONTH_COLUMN,
    rebalance_by_month,
    with_purchase_month,
)
from marketmill.plans.models import Models
from marketmill.sources.scratch import create_literal_df, materialize, materialized
from marketmill.sources.tables import StoredTable


class _FeedHighWaterMark:
    """Per-order high-water mark that prevents late-arriving updates from overwriting newer data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, f"{path}/feed_position", key=["order_id"], lookup_by="order_id"
        )

    def reset(self) -> None:
        if self._table.exists():
            self._table.replace(self._table.read().limit(0))

    @contextmanager
    def advance(
        self, orders: StoredTable, updates_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the merge actions for raw updates, then advance the high-water mark if the ``with`` block succeeds."""
        latest_df = materialize(
            feed.get_latest_versions(
                feed.parse_accepted_updates(feed.with_verdict(updates_df))
            )
        )
        high_water_marks_df = (
            self._table.read(keys_of=latest_df) if self._table.exists() else None
        )
        actions_df = materialize(
            feed.determine_merge_actions(
                orders.read(keys_of=latest_df), latest_df, high_water_marks_df
            )
        )
        yield actions_df
        self._table.merge(actions_df.select("order_id", "known_as_of"))


class StoredOrders:
    """Staged orders, updated incrementally from the live feed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, f"{path}/orders", key=["order_id"], lookup_by="order_id"
        )
        self._position = _FeedHighWaterMark(spark, path)

    def replace(self, orders: DataFrame) -> None:
        """Reset the high-water marks and overwrite the table with the staged orders of a full export."""
        self._position.reset()
        self._table.replace(orders)

    def merge_feed(self, updates_df: DataFrame) -> DataFrame:
        """Atomically upsert orders from raw updates and return the ``action`` per order.

        The merge is idempotent, ignores rejected updates and never deletes rows.
        """
        with self._position.advance(self._table, updates_df) as actions_df:
            self._table.merge(feed.get_upserted_orders(actions_df))
        return actions_df.select("order_id", "action")

    def read(self) -> DataFrame:
        return self._table.read()


class MonthlySales:
    """The order fact table, partitioned by purchase month, and the monthly sales mart derived from it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.fact = StoredTable(
            spark, f"{path}/fact_orders", key=["order_id"], partition_by=[MONTH_COLUMN]
        )
        self.mart = StoredTable(spark, f"{path}/monthly_sales", key=["month_start"])
        self._position = _FeedHighWaterMark(spark, path)

    def replace(self, fact_orders: DataFrame) -> None:
        """Reset the high-water marks, overwrite the fact table and rebuild the mart."""
        self._position.reset()
        self.mart.replace(
            marts.monthly_sales(
                self.fact.replace(rebalance_by_month(fact_orders, ["order_id"]))
            )
        )

    def merge_feed(self, updates_df: DataFrame, models: Models) -> list[date | None]:
        """Apply raw order updates and return the affected months.

        Changed orders get their customer, line items, payments and review from ``models``. Distinct customer counts
        are not additive, so each affected month is re-aggregated from its partition of the fact table.
        """
        with self._position.advance(self.fact, updates_df) as actions_df:
            months = [
                row.month_start
                for row in feed.get_affected_months(actions_df).collect()
            ]
            if months:
                changed_df = materialize(
                    with_purchase_month(
                        _build_order_facts(feed.get_upserted_orders(actions_df), models)
                    )
                )
                unchanged_df = (
                    self.fact.read()
                    .filter(is_in(MONTH_COLUMN, months))
                    .join(changed_df, "order_id", "left_anti")
                )
                # Write the mart first: if the job fails between the two writes, a retry detects the same changes.
                self._replace_months(
                    months, marts.monthly_sales(unchanged_df.unionByName(changed_df))
                )
                self.fact.merge(changed_df)
        return months

    def _replace_months(
        self, months: list[date | None], recomputed_df: DataFrame
    ) -> None:
        months_df = create_literal_df(
            self.spark, [(month,) for month in months], "touched date"
        )
        joined_df = months_df.join(
            recomputed_df,
            months_df["touched"].eqNullSafe(recomputed_df["month_start"]),
            "left",
        )
        self.mart.merge(
            joined_df.selectExpr(
                "touched AS month_start", "* EXCEPT (touched, month_start)"
            ),
            delete_when="orders IS NULL",
        )


def _build_order_facts(orders: DataFrame, models: Models) -> DataFrame:
    """Build fact rows for a small set of orders, prefiltering the input tables to those orders before aggregating."""
    items_df, payments_df, reviews_df = (
        prefilter_lookup(orders, lookup_df, "order_id")
        for lookup_df in (
            models.stg_order_items,
            models.stg_order_payments,
            models.review_scores,
        )
    )
    customers_df = prefilter_lookup(orders, models.stg_customers, "customer_id")
    return star.fact_orders(orders, customers_df, items_df, payments_df, reviews_df)


class SellerHistory:
    """SCD Type 2 history of seller addresses, with a validity period for each version.

    The source snapshots are also stored, so that late-arriving exports can be applied in date order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sightings = StoredTable(
            spark,
            f"{path}/sightings",
            ["seller_id", "exported_on"],
            lookup_by="seller_id",
        )
        self._versions = StoredTable(
            spark, f"{path}/versions", ["seller_id", "version"], lookup_by="seller_id"
        )

    def merge_exports(self, exports_df: DataFrame) -> None:
        """Merge exports of any date and rewrite the affected versions. The merge is idempotent."""
        with materialized(
            history.deduplicate_seller_exports(history.clean_seller_exports(exports_df))
        ) as incoming_df:
            seller_ids_df = incoming_df.select("seller_id").distinct()
            stored_snapshots_df = (
                self._sightings.read(keys_of=seller_ids_df)
                if self._sightings.exists()
                else incoming_df.limit(0)
            )
            with materialized(
                history.deduplicate_seller_exports(
                    incoming_df.union(stored_snapshots_df)
                )
            ) as snapshots_df:
                versions_df = history.versions(snapshots_df)
                stored_versions_df = (
                    self._versions.read(keys_of=seller_ids_df)
                    if self._versions.exists()
                    else versions_df.limit(0)
                )
                self._sightings.merge(snapshots_df.subtract(stored_snapshots_df))
                self._versions.merge(
                    history.diff_seller_history(stored_versions_df, versions_df),
                    delete_when="is_gone",
                )

    def read(self) -> DataFrame:
        return self._versions.read().drop("is_gone")
