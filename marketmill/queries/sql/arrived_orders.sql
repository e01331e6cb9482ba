SELECT *
FROM live_orders
WHERE order_status = 'delivered' AND delivered_to_customer_at IS NOT NULL
