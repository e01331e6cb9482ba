SELECT order_id, customer_id, customer_unique_id, state AS customer_state, order_status,
       purchased_at, purchased_at::DATE AS purchase_date, approved_at,
       delivered_to_carrier_at, delivered_to_customer_at, estimated_delivery_at,
       coalesce(COLUMNS(sold.* EXCLUDE (order_id)), 0), paid.* EXCLUDE (order_id), review_score,
       legs.* EXCLUDE (order_id)
FROM stg_orders
JOIN order_delivery_measures AS legs USING (order_id)
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN order_item_rollup AS sold USING (order_id)
LEFT JOIN order_payment_rollup AS paid USING (order_id)
LEFT JOIN stg_order_reviews USING (order_id)
