SELECT order_id, rule, order_status, purchased_at, delivered_to_customer_at, order_total_value
FROM (
    SELECT *, 'non_negative_money' AS rule FROM fact_orders
    WHERE order_total_value < 0 OR gross_merchandise_value < 0 OR freight_value < 0
    UNION ALL SELECT *, 'delivery_after_purchase' FROM fact_orders WHERE purchased_at > delivered_to_customer_at
    UNION ALL SELECT *, 'delivered_has_date' FROM fact_orders WHERE order_status = 'delivered' AND is_late IS NULL
)
