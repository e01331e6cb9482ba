SELECT customer_state, count(*) AS orders, avg(estimated_delivery_days) AS avg_estimated_days,
       list(actual_delivery_days ORDER BY actual_delivery_days)[(orders + 1) // 2] AS median_days,
       list(actual_delivery_days ORDER BY actual_delivery_days)[(9 * orders + 9) // 10] AS p90_days,
       len([days FOR days IN list(estimated_delivery_days) IF days > p90_days]) AS over_promised,
       avg_estimated_days > p90_days AS can_tighten
FROM arrived_orders
WHERE actual_delivery_days IS NOT NULL AND estimated_delivery_days IS NOT NULL
GROUP BY customer_state
