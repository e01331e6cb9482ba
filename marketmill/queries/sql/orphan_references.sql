SELECT *, if(value IS NULL, 'missing', 'orphan') AS problem, count(*) AS row_count
FROM (
    SELECT 'stg_orders' AS table_name, 'customer_id' AS column_name, customer_id AS value
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_order_items', 'order_id', order_id FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'stg_order_items', 'product_id', product_id FROM stg_order_items ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'stg_order_items', 'seller_id', seller_id FROM stg_order_items ANTI JOIN stg_sellers USING (seller_id)
    UNION ALL
    SELECT 'stg_order_payments', 'order_id', order_id FROM stg_order_payments ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'stg_order_reviews', 'order_id', order_id FROM stg_order_reviews ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'stg_customers', 'zip_code_prefix', zip_code_prefix
    FROM stg_customers ANTI JOIN stg_geolocation USING (zip_code_prefix)
)
GROUP BY ALL
