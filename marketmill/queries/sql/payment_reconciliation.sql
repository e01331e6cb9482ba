SELECT order_id, order_total_value, payment_value, payment_value - order_total_value AS gap
FROM fact_orders
WHERE order_status = 'delivered' AND gap NOT BETWEEN -1 AND 1
