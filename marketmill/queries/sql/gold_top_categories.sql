SELECT category, (row_number() OVER (ORDER BY sum(price) DESC, category))::INTEGER AS category_rank,
       sum(price) AS revenue, count(DISTINCT customer_unique_id) AS gold_customers
FROM fact_order_items
JOIN dim_products USING (product_id)
JOIN stg_customers USING (customer_id)
WHERE customer_unique_id IN (SELECT customer_unique_id FROM customer_metrics WHERE customer_segment = 'gold')
GROUP BY category
QUALIFY category_rank <= 10
