SELECT *, date_trunc('month', purchase_date)::DATE AS month_start
FROM fact_order_items
WHERE order_status NOT IN ('canceled', 'unavailable')
