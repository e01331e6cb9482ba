SELECT model, if(model LIKE 'stg%', 'staging', 'analytics') AS layer, if(layer = 'staging', 'view', 'table') AS kind,
       row_count, column_count
FROM (
    SELECT 'stg_customers' AS model, count(*) AS row_count, 5 AS column_count FROM stg_customers
    UNION ALL SELECT 'stg_sellers', count(*), 4 FROM stg_sellers
    UNION ALL SELECT 'stg_geolocation', count(*), 5 FROM stg_geolocation
    UNION ALL SELECT 'stg_orders', count(*), 8 FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*), 7 FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', count(*), 5 FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', count(*), 7 FROM stg_order_reviews
    UNION ALL SELECT 'stg_products', count(*), 11 FROM stg_products
    UNION ALL SELECT 'dim_customers', count(*), 7 FROM dim_customers
    UNION ALL SELECT 'dim_sellers', count(*), 6 FROM dim_sellers
    UNION ALL SELECT 'dim_products', count(*), 8 FROM dim_products
    UNION ALL SELECT 'dim_date', count(*), 7 FROM dim_date
    UNION ALL SELECT 'fact_order_items', count(*), 11 FROM fact_order_items
    UNION ALL SELECT 'fact_orders', count(*), 26 FROM fact_orders
    UNION ALL SELECT 'monthly_sales', count(*), 10 FROM monthly_sales
    UNION ALL SELECT 'top_products_monthly', count(*), 8 FROM top_products_monthly
    UNION ALL SELECT 'category_region_sales', count(*), 6 FROM category_region_sales
    UNION ALL SELECT 'customer_metrics', count(*), 14 FROM customer_metrics
    UNION ALL SELECT 'seller_performance', count(*), 10 FROM seller_performance
    UNION ALL SELECT 'delivery_performance_by_state', count(*), 10 FROM delivery_performance_by_state
)
