SELECT customer_state, measure, len(days) AS orders, days[(50 * orders + 99) // 100] AS p50,
       days[(90 * orders + 99) // 100] AS p90, days[(99 * orders + 99) // 100] AS p99
FROM (
    SELECT customer_state, measure, list(days ORDER BY days) AS days
    FROM arrived_orders UNPIVOT (days FOR measure IN (actual_delivery_days, seller_handling_days, carrier_transit_days))
    GROUP BY ALL
)
