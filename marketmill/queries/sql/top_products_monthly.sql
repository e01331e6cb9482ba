SELECT month_start, product_id, category, count(*) AS units_sold, count(DISTINCT order_id) AS orders,
       sum(price) AS revenue, sum(freight_value) AS freight,
       (row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, units_sold DESC, product_id))::INTEGER
           AS revenue_rank
FROM live_lines
LEFT JOIN dim_products USING (product_id)
GROUP BY month_start, product_id, category
QUALIFY revenue_rank <= 50
