WITH touched AS (
    SELECT date_trunc('month', purchased_at)::DATE AS touched_month
    FROM (SELECT order_id, purchased_at FROM stg_orders UNION SELECT order_id, purchased_at FROM orders_upsert)
    WHERE order_id IN (SELECT order_id FROM orders_upsert WHERE action IN ('inserted', 'updated'))
)
SELECT *, EXISTS (FROM touched WHERE touched_month IS NOT DISTINCT FROM month_start) AS refreshed
FROM (
    SELECT date_trunc('month', purchased_at)::DATE AS month_start, count(*) AS orders,
           count(DISTINCT customer_unique_id) AS customers, coalesce(sum(item_count), 0)::BIGINT AS items_sold,
           coalesce(sum(COLUMNS(['gross_merchandise_value', 'freight_value'])), 0),
           coalesce(sum(order_total_value), 0) AS total_revenue, total_revenue / orders AS avg_order_value,
           avg(review_score) AS avg_review_score,
           count(*) FILTER (delivered_to_customer_at > estimated_delivery_at) / orders AS late_delivery_rate
    FROM orders_upsert
    LEFT JOIN stg_customers USING (customer_id)
    LEFT JOIN order_item_rollup USING (order_id)
    LEFT JOIN stg_order_reviews USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY month_start
)
