SELECT customer_state, delivered_orders, avg_delivery_days, avg_freight_value, late_rate,
       (row_number() OVER (ORDER BY avg_delivery_days DESC, customer_state))::INTEGER AS slow_rank,
       (row_number() OVER (ORDER BY avg_delivery_days, customer_state))::INTEGER AS fast_rank,
       (row_number() OVER (ORDER BY late_rate DESC, customer_state))::INTEGER AS late_rank,
       late_rank <= 8 AS is_hotspot
FROM delivery_performance_by_state
