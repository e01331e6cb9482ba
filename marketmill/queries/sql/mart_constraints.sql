SELECT *, if(failures > 0, 'error', 'pass') AS status
FROM (
    SELECT 'customer_metrics' AS table_name, 'customer_unique_id' AS column_name, 'not_null' AS check_name,
           count(*) AS failures
    FROM customer_metrics WHERE customer_unique_id IS NULL
    UNION ALL SELECT 'customer_metrics', 'customer_unique_id', 'unique', count(key)
    FROM (SELECT customer_unique_id AS key FROM customer_metrics GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'customer_metrics', 'lifetime_value', 'not_null', count(*)
    FROM customer_metrics WHERE lifetime_value IS NULL
    UNION ALL SELECT 'customer_metrics', 'customer_segment', 'accepted_values', count(DISTINCT customer_segment)
    FROM customer_metrics WHERE customer_segment NOT IN ('gold', 'silver', 'repeat', 'lapsed', 'standard')
    UNION ALL SELECT 'monthly_sales', 'month_start', 'not_null', count(*) FROM monthly_sales WHERE month_start IS NULL
    UNION ALL SELECT 'monthly_sales', 'month_start', 'unique', count(key)
    FROM (SELECT month_start AS key FROM monthly_sales GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'top_products_monthly', 'month_start,product_id', 'unique_combination', count(*)
    FROM (SELECT 1 FROM top_products_monthly GROUP BY month_start, product_id HAVING count(*) > 1)
    UNION ALL SELECT 'top_products_monthly', 'revenue_rank', 'not_null', count(*)
    FROM top_products_monthly WHERE revenue_rank IS NULL
    UNION ALL SELECT 'category_region_sales', 'month_start,category,customer_state', 'unique_combination', count(*)
    FROM (SELECT 1 FROM category_region_sales GROUP BY month_start, category, customer_state HAVING count(*) > 1)
    UNION ALL SELECT 'delivery_performance_by_state', 'customer_state', 'not_null', count(*)
    FROM delivery_performance_by_state WHERE customer_state IS NULL
    UNION ALL SELECT 'delivery_performance_by_state', 'customer_state', 'unique', count(key)
    FROM (SELECT customer_state AS key FROM delivery_performance_by_state GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'seller_performance', 'seller_id', 'not_null', count(*)
    FROM seller_performance WHERE seller_id IS NULL
    UNION ALL SELECT 'seller_performance', 'seller_id', 'unique', count(key)
    FROM (SELECT seller_id AS key FROM seller_performance GROUP BY key HAVING count(*) > 1)
)
