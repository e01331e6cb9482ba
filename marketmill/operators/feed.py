"""Order change feed processing. Each update is a full order snapshot and may be duplicated, late or malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketmill.functions.orders import ORDER_STATUSES
from marketmill.functions.parsing import clean_label, is_bad_time
from marketmill.functions.sql import named_columns, is_in
from marketmill.operators.staging import ORDER_COLUMNS
from marketmill.sources.raw import ORDER_TIMESTAMP_COLUMNS

IS_ACCEPTED = "verdict = 'accepted'"
IS_APPLIED = "action IN ('inserted', 'updated')"

# An order's current version is the one with the largest sort key.
VERSION_SORT_KEY = "struct(changed_at, update_id)"

# Rules are evaluated in order; the first match determines the update's verdict.
VALIDATION_RULES = {
    "missing_order_id": "order_id IS NULL",
    "missing_customer_id": "customer_id IS NULL",
    "bad_status": f"{is_in(clean_label('order_status'), ORDER_STATUSES)} IS NOT TRUE",
    "missing_purchase_time": "order_purchase_timestamp IS NULL",
    "bad_time": " OR ".join(map(is_bad_time, ORDER_TIMESTAMP_COLUMNS)),
    "accepted": "true",
}

_MILESTONE_COLUMNS = (
    "purchased_at",
    "approved_at",
    "delivered_to_carrier_at",
    "delivered_to_customer_at",
)
ORDER_COLUMN_NAMES = (
    "order_id",
    "customer_id",
    "order_status",
    *_MILESTONE_COLUMNS,
    "estimated_delivery_at",
)


def with_verdict(updates: DataFrame) -> DataFrame:
    """Add ``verdict``: the first warehouse type or constraint violation, or ``accepted``. Never raises on bad data."""
    cases = " ".join(
        f"WHEN {condition} THEN '{verdict}'"
        for verdict, condition in VALIDATION_RULES.items()
    )
    return updates.selectExpr("*", f"CASE {cases} END AS verdict")


def deduplicate_and_validate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate raw updates, adding each one's ``verdict`` and its occurrence count as ``copies``."""
    validated = with_verdict(updates)
    return validated.groupBy(*validated.columns).agg(*named_columns(copies="count(*)"))


def parse_accepted_updates(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse accepted updates into the staged order schema, plus ``update_id``, ``changed_at`` and ``extra_cols``."""
    return validated.filter(IS_ACCEPTED).selectExpr(
        *ORDER_COLUMNS, "update_id", "changed_at", *extra_cols
    )


def get_latest_versions(accepted: DataFrame) -> DataFrame:
    """Return the latest update for each order, regardless of arrival order."""
    latest = accepted.groupBy("order_id").agg(
        *named_columns(latest=f"max_by(struct(*), {VERSION_SORT_KEY})")
    )
    return latest.select("latest.*")


def determine_merge_actions(
    orders: DataFrame, latest: DataFrame, merge_state: DataFrame | None = None
) -> DataFrame:
    """Determine the ``action`` needed to merge each row from :func:`get_latest_versions` into ``orders``.

    An update is ``stale`` if it differs from the stored order but is not newer than its version: the
    ``known_as_of`` from an earlier merge in ``merge_state``, or else its last milestone. This makes the result
    independent of how updates are batched. ``stored_purchased_at`` identifies an updated order's previous month.
    """
    order_struct = f"struct({', '.join(ORDER_COLUMN_NAMES)})"
    last_milestone = f"struct(greatest({', '.join(_MILESTONE_COLUMNS)}) AS changed_at, {2**63 - 1} AS update_id)"
    existing = orders.selectExpr(
        "order_id", f"{order_struct} AS stored", f"{last_milestone} AS exported_as_of"
    )
    candidates = latest.join(existing, "order_id", "left")
    as_of = "exported_as_of"
    if merge_state is not None:
        candidates = candidates.join(merge_state, "order_id", "left")
        as_of = "coalesce(known_as_of, exported_as_of)"
    action_expr = f"""
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN stored = {order_struct} THEN 'unchanged'
             WHEN {VERSION_SORT_KEY} <= {as_of} THEN 'stale'
             ELSE 'updated' END
    """
    return candidates.selectExpr(
        *ORDER_COLUMN_NAMES,
        f"{action_expr} AS action",
        f"greatest({VERSION_SORT_KEY}, {as_of}) AS known_as_of",
        "stored.purchased_at AS stored_purchased_at",
    )


def get_upserted_orders(merge_actions: DataFrame) -> DataFrame:
    """Return the orders that a merge inserts or updates, in the staged order schema."""
    return merge_actions.filter(IS_APPLIED).selectExpr(*ORDER_COLUMN_NAMES)


def get_affected_months(merge_actions: DataFrame) -> DataFrame:
    """Return the distinct old and new ``month_start`` of upserted orders; null for a stored order with no date."""
    timestamps_expr = (
        "array(purchased_at, if(action = 'updated', stored_purchased_at, purchased_at))"
    )
    purchase_times = merge_actions.filter(IS_APPLIED).selectExpr(
        f"explode({timestamps_expr}) AS purchased_at"
    )
    return purchase_times.selectExpr(
        "trunc(purchased_at, 'month') AS month_start"
    ).distinct()
