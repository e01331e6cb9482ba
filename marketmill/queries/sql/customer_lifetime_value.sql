SELECT customer_unique_id, min(customer_state) AS state, count(*) AS order_count,
       sum(order_total_value) AS lifetime_value, sum(gross_merchandise_value) AS lifetime_merchandise_value,
       lifetime_value / order_count AS avg_order_value,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
       avg(review_score) AS avg_review_score
FROM live_orders
GROUP BY customer_unique_id
