"""Shared order definitions: accepted values, filter predicates and delivery measures."""

# Accepted values for the source system's order statuses, payment types and review scores.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# Sales include only active orders. An unrecognized status counts as active; a null status does not.
IS_ACTIVE_ORDER = "order_status NOT IN ('canceled', 'unavailable')"
IS_DELIVERED = "order_status = 'delivered'"
IS_DELIVERED_WITH_DATE = f"({IS_DELIVERED} AND delivered_to_customer_at IS NOT NULL)"

PURCHASE_MONTH = "trunc(purchase_date, 'month')"

# Aggregate expression. Undelivered orders count as on time.
LATE_RATE = "avg(if(is_late, 1, 0))"

# Durations are in calendar days, while is_late compares timestamps, so an order can be late by 0 days.
DELIVERY_MEASURES = {
    "actual_delivery_days": "datediff(delivered_to_customer_at, purchased_at)",
    "estimated_delivery_days": "datediff(estimated_delivery_at, purchased_at)",
    "delivery_delay_days": "datediff(delivered_to_customer_at, estimated_delivery_at)",
    "is_late": "nvl2(delivered_to_customer_at, (delivered_to_customer_at > estimated_delivery_at) IS TRUE, NULL)",
    "approval_days": "datediff(approved_at, purchased_at)",
    "seller_handling_days": "datediff(delivered_to_carrier_at, approved_at)",
    "carrier_transit_days": "datediff(delivered_to_customer_at, delivered_to_carrier_at)",
}
