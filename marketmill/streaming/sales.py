"""Streaming jobs for order items and payments. Rows are not deduplicated, and late data is never dropped."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from marketmill.functions.orders import IS_ACTIVE_ORDER
from marketmill.functions.sql import named_columns
from marketmill.operators import staging, star
from marketmill.settings import DEFAULTS
from marketmill.sources.scratch import materialized
from marketmill.sources.tables import StoredTable
from marketmill.streaming.job import StreamJob, add_to_totals, lookup_referenced_rows


class CategorySales(StreamJob):
    """Incrementally updates sales by category and region in ``mart`` from a stream of raw order items.

    Units and revenue are additive. An order must count once per category even if its items arrive days apart,
    so ``ledger`` records each batch's contribution per order and category.
    """

    _GROUP = ("month_start", "category", "customer_state")

    @property
    def mart(self) -> StoredTable:
        return self.table("category_region_sales")

    @property
    def ledger(self) -> StoredTable:
        return self.table("ledger", lookup_by="order_id")

    def start(
        self,
        items: DataFrame,
        orders: DataFrame,
        products: DataFrame,
        customers: DataFrame,
    ) -> StreamingQuery:
        """Start the streaming query. ``orders``, ``products`` and ``customers`` are static staging tables."""
        active_orders = star.with_customer(
            orders.filter(IS_ACTIVE_ORDER), customers
        ).selectExpr(
            "order_id",
            "trunc(date(purchased_at), 'month') AS month_start",
            "customer_state",
        )
        return self._start(
            staging.stg_order_items(items),
            live_orders=self._lookup_copy("live_orders", active_orders, "order_id"),
            products=self._lookup_copy(
                "products", products.select("product_id", "category"), "product_id"
            ),
        )

    def apply(
        self,
        batch: DataFrame,
        version: int,
        live_orders: StoredTable,
        products: StoredTable,
    ) -> None:
        active_items = batch.select("order_id", "product_id", "price").join(
            lookup_referenced_rows(live_orders, batch), "order_id"
        )
        with materialized(active_items) as items:
            categorized_items = star.with_category(
                items, lookup_referenced_rows(products, items)
            )
            sales = categorized_items.groupBy("order_id", *self._GROUP).agg(
                *named_columns(units_sold="count(*)", orders="1", revenue="sum(price)")
            )
            ledger_entries = self.ledger.merge(
                self._without_recounting(sales, items, version), version
            )
        add_to_totals(self.mart, ledger_entries.drop("order_id"), self._GROUP, version)

    def _without_recounting(
        self, sales: DataFrame, items: DataFrame, version: int
    ) -> DataFrame:
        """Set ``orders`` to 0 where an earlier batch has counted the order in that category."""
        if not self.ledger.exists(before=version):
            return sales
        counted_entries = lookup_referenced_rows(
            self.ledger, items, before=version
        ).filter("orders = 1")
        counted_keys = counted_entries.selectExpr(
            "order_id AS counted_order", "category AS counted_category"
        )
        return (
            sales.join(
                counted_keys,
                expr("order_id = counted_order AND category <=> counted_category"),
                "left",
            )
            .withColumn("orders", expr("int(counted_order IS NULL)"))
            .drop(*counted_keys.columns)
        )


def reconcile_payments(
    items: DataFrame, payments: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return the total, amount paid and reconciliation verdict for each order in either raw table or stream.

    A union followed by an aggregation keeps only three values of state per order. A stream-stream join would
    keep every row in state and pair each order item with each payment.
    """
    charges = staging.stg_order_items(items).selectExpr(
        "order_id", "true AS is_line", "price + freight_value AS amount"
    )
    payment_amounts = staging.stg_order_payments(payments).selectExpr(
        "order_id", "false", "payment_value"
    )
    verdict_sql = f"""
        CASE WHEN NOT has_lines THEN 'no_lines'
             WHEN payment_value IS NULL THEN 'unpaid'
             WHEN abs(payment_value - order_total_value) > {tolerance} THEN 'gap'
             ELSE 'matched' END
    """
    return (
        charges.union(payment_amounts)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *named_columns(
                order_total_value="coalesce(sum(if(is_line, amount, NULL)), 0)",
                payment_value="sum(if(is_line, NULL, amount))",
                has_lines="bool_or(is_line)",
            )
        )
        .selectExpr("* EXCEPT (has_lines)", f"{verdict_sql} AS verdict")
    )


class PaymentReconciliation(StreamJob):
    """Upserts an order's reconciliation verdict into ``matches`` whenever one of its items or payments arrives."""

    @property
    def matches(self) -> StoredTable:
        return self.table("matches", "order_id")

    def start(
        self,
        items: DataFrame,
        payments: DataFrame,
        tolerance: Decimal = DEFAULTS.payment_tolerance,
    ) -> StreamingQuery:
        return self._start(reconcile_payments(items, payments, tolerance), "update")

    def apply(self, batch: DataFrame, version: int) -> None:
        self.matches.merge(batch, version)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the micro-batch without materializing it, since it is written only once."""
        self.apply(batch, batch_id + 1)
