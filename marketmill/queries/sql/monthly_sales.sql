SELECT month_start, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
       sum(item_count)::BIGINT AS items_sold, sum(COLUMNS(['gross_merchandise_value', 'freight_value'])),
       sum(order_total_value) AS total_revenue, total_revenue / orders AS avg_order_value,
       avg(review_score) AS avg_review_score, count(*) FILTER (is_late) / orders AS late_delivery_rate
FROM live_orders
GROUP BY month_start
