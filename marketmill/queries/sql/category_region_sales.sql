SELECT month_start, category, state AS customer_state,
       count(*) AS units_sold, count(DISTINCT order_id) AS orders, sum(price) AS revenue
FROM live_lines
LEFT JOIN dim_products USING (product_id)
LEFT JOIN stg_customers USING (customer_id)
GROUP BY ALL
