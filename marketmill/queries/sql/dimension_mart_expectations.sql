SELECT * EXCLUDE (allowed), unexpected <= allowed * tested AS success
FROM (
    SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS expectation,
           count(*) AS tested, count(*) FILTER (copies > 1) AS unexpected, 0.00 AS allowed
    FROM (SELECT count(*) OVER (PARTITION BY customer_id) AS copies FROM dim_customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'dim_customers', 'customer_unique_id', 'not_null', count(*),
                     count(*) - count(customer_unique_id), 0
    FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'state', 'length', count(state), count(*) FILTER (length(state) <> 2), 0
    FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'lat', 'between', count(lat), count(*) FILTER (lat NOT BETWEEN -34 AND 6), 0.01
    FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', 'unique', count(*), count(*) FILTER (copies > 1), 0
    FROM (SELECT count(*) OVER (PARTITION BY product_id) AS copies FROM dim_products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'dim_products', 'category', 'not_null', count(*), count(*) - count(category), 0 FROM dim_products
    UNION ALL SELECT 'monthly_sales', 'month_start', 'unique', count(*), count(*) FILTER (copies > 1), 0
    FROM (SELECT count(*) OVER (PARTITION BY month_start) AS copies FROM monthly_sales WHERE month_start IS NOT NULL)
    UNION ALL SELECT 'monthly_sales', 'total_revenue', 'between', count(total_revenue),
                     count(*) FILTER (total_revenue < 0), 0
    FROM monthly_sales
    UNION ALL SELECT 'monthly_sales', 'late_delivery_rate', 'between', count(late_delivery_rate),
                     count(*) FILTER (late_delivery_rate NOT BETWEEN 0 AND 1), 0
    FROM monthly_sales
    UNION ALL SELECT 'customer_metrics', 'customer_unique_id', 'unique', count(*), count(*) FILTER (copies > 1), 0
    FROM (SELECT count(*) OVER (PARTITION BY customer_unique_id) AS copies
          FROM customer_metrics WHERE customer_unique_id IS NOT NULL)
    UNION ALL SELECT 'customer_metrics', 'customer_segment', 'in_set', count(customer_segment),
                     count(*) FILTER (customer_segment NOT IN ('gold', 'silver', 'repeat', 'lapsed', 'standard')), 0
    FROM customer_metrics
    UNION ALL SELECT 'customer_metrics', 'order_count', 'between', count(order_count),
                     count(*) FILTER (order_count < 1), 0
    FROM customer_metrics
)
