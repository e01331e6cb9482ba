SELECT customer_unique_id, state, lifetime_value, recency_days, favourite_category, category_spend
FROM customer_metrics
LEFT JOIN (
    SELECT customer_unique_id, category AS favourite_category, sum(price) AS category_spend
    FROM live_lines
    JOIN dim_products USING (product_id)
    JOIN stg_customers USING (customer_id)
    WHERE price IS NOT NULL
    GROUP BY customer_unique_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY category_spend DESC, category) = 1
) USING (customer_unique_id)
WHERE customer_segment = 'gold' AND customer_unique_id IS NOT NULL
  AND state IN (SELECT name FROM revenue_leaders WHERE list = 'state' AND revenue_rank <= 3)
