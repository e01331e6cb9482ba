"""Streaming jobs for the order feed. Results are independent of batch boundaries, arrival order and duplicates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketmill.functions.orders import (
    IS_DELIVERED_WITH_DATE,
    IS_ACTIVE_ORDER,
    PURCHASE_MONTH,
)
from marketmill.functions.sql import named_columns
from marketmill.operators import feed, star
from marketmill.sources.tables import StoredTable, merge_concurrently
from marketmill.streaming.job import StreamJob, add_to_totals, lookup_referenced_rows

LATENESS_LIMIT_HOURS = 168


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``, keeping one state entry per update."""
    return drop_recent_duplicates(updates_df).dropDuplicates(["update_id"])


def drop_recent_duplicates(updates_df: DataFrame) -> DataFrame:
    """Drop duplicate updates within each task, tracking only the IDs in the current and previous Arrow batch.

    Streaming deduplication does no partial aggregation before its shuffle, so a source that keeps resending one
    update would otherwise overload a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_ids = pa.array([], pa.int64())
        for batch in batches:
            ids = pc.unique(batch["update_id"])
            yield batch.take(
                pc.index_in(
                    ids.filter(pc.invert(pc.is_in(ids, previous_ids))),
                    batch["update_id"],
                )
            )
            previous_ids = ids

    return updates_df.mapInArrow(deduplicate_batches, updates_df.schema)


def current_versions(updates_df: DataFrame) -> DataFrame:
    """Emit, in update mode, the latest raw update of each order affected by a batch and each new rejected update.

    ``versions`` counts an order's distinct accepted updates. All state is keyed, so the cost of a batch
    scales with its size rather than with the stream's history.
    """
    return (
        feed.with_verdict(deduplicate_updates(updates_df))
        .selectExpr(
            f"if({feed.IS_ACCEPTED}, order_id, NULL) AS accepted_order",
            f"if({feed.IS_ACCEPTED}, NULL, update_id) AS rejected_update",
            f"{feed.VERSION_SORT_KEY} AS recency",
            "struct(*) AS update",
        )
        .groupBy("accepted_order", "rejected_update")
        .agg(*named_columns(latest="max_by(update, recency)", versions="count(*)"))
        .select("latest.*", "versions")
    )


class OrderState(StreamJob):
    """Upserts the latest version of each order into ``orders`` and appends rejected updates to ``quarantine``."""

    @property
    def orders(self) -> StoredTable:
        return self.table("orders", "order_id")

    @property
    def quarantine(self) -> StoredTable:
        return self.table("quarantine")

    def start(self, updates_df: DataFrame) -> StreamingQuery:
        return self._start(current_versions(updates_df), "update")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        rejected_df = batch_df.filter(f"NOT {feed.IS_ACCEPTED}").drop("versions")
        merge_concurrently(
            {
                self.orders: feed.parse_accepted_updates(batch_df, "versions"),
                self.quarantine: rejected_df,
            },
            version,
        )


class StatusCounts(StreamJob):
    """Counts accepted updates per day and status in ``counts``.

    Updates that exceed the lateness limit are counted separately and stored in ``too_late``. Lateness is computed
    from each row's ``changed_at`` and ``received_at``, because a watermark would make it depend on batching.
    """

    @property
    def counts(self) -> StoredTable:
        return self.table("counts")

    @property
    def too_late(self) -> StoredTable:
        return self.table("too_late")

    def start(
        self, updates_df: DataFrame, limit_hours: int = LATENESS_LIMIT_HOURS
    ) -> StreamingQuery:
        too_late_expr = (
            f"received_at > changed_at + INTERVAL {limit_hours} HOURS AS is_too_late"
        )
        accepted_df = feed.parse_accepted_updates(
            feed.with_verdict(updates_df), "received_at", too_late_expr
        )
        return self._start(deduplicate_updates(accepted_df))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        delta_df = batch_df.selectExpr(
            "date(changed_at) AS change_date",
            "order_status",
            "int(NOT is_too_late) AS updates",
            "int(is_too_late) AS too_late",
        )
        self.too_late.merge(batch_df.filter("is_too_late").drop("is_too_late"), version)
        add_to_totals(self.counts, delta_df, ["change_date", "order_status"], version)


class DeliveryMonitor(StreamJob):
    """Maintains delivery metrics per purchase month and customer state as orders are placed, delivered or canceled.

    ``contributions`` stores what each order last added to ``totals``, so it can be retracted when the order is
    updated, even if the update moves the order to another month or state.
    """

    _GROUP = ("month_start", "customer_state")
    _CONTRIBUTION = {
        "open_orders": f"int({IS_ACTIVE_ORDER} AND NOT {IS_DELIVERED_WITH_DATE})",
        "delivered_orders": f"int({IS_DELIVERED_WITH_DATE})",
        "late_orders": f"int({IS_DELIVERED_WITH_DATE} AND is_late)",
        "delivery_days": f"if({IS_DELIVERED_WITH_DATE}, actual_delivery_days, 0)",
    }

    @property
    def contributions(self) -> StoredTable:
        return self.table("contributions", "order_id", lookup_by="order_id")

    @property
    def totals(self) -> StoredTable:
        return self.table("totals")

    def start(self, updates_df: DataFrame, customers_df: DataFrame) -> StreamingQuery:
        """Start the query, using the staged customers in ``customers_df`` as a static lookup table."""
        lookup_df = customers_df.select("customer_id", "customer_unique_id", "state")
        buyers = self._lookup_copy("buyers", lookup_df, "customer_id")
        return self._start(
            feed.parse_accepted_updates(current_versions(updates_df)),
            "update",
            buyers=buyers,
        )

    def apply(self, batch_df: DataFrame, version: int, buyers: StoredTable) -> None:
        enriched_df = star.with_customer(
            batch_df, lookup_referenced_rows(buyers, batch_df)
        )
        contributions_df = star.with_delivery_measures(enriched_df).select(
            "order_id",
            *named_columns(month_start=PURCHASE_MONTH),
            "customer_state",
            *named_columns(**self._CONTRIBUTION),
        )
        delta_df = self.contributions.merge(contributions_df, version).drop("order_id")
        if self.contributions.exists(before=version):
            previous_df = self.contributions.read(before=version, keys_of=batch_df)
            delta_df = delta_df.union(
                previous_df.selectExpr(
                    *self._GROUP, *(f"-{metric}" for metric in self._CONTRIBUTION)
                )
            )
        add_to_totals(self.totals, delta_df, self._GROUP, version)

    def figures(self) -> DataFrame:
        """Return order counts and average delivery days for each month and state with open or delivered orders."""
        return (
            self.totals.read()
            .filter("open_orders + delivered_orders > 0")
            .selectExpr(
                "* EXCEPT (delivery_days)",
                "try_divide(delivery_days, delivered_orders) AS avg_delivery_days",
            )
        )
