SELECT table_name, sum(n)::BIGINT AS row_count, sum(if(complete, 0, n))::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys, count(*) FILTER (complete AND n > 1) AS repeated_keys,
       sum(if(complete, n - 1, 0))::BIGINT AS surplus_rows
FROM (
    SELECT table_name, key, list_count(key) = len(key) AS complete, count(*) AS n
    FROM (
        SELECT 'raw_customers' AS table_name, [customer_id] AS key FROM raw_customers
        UNION ALL SELECT 'raw_sellers', [seller_id] FROM raw_sellers
        UNION ALL
        SELECT 'raw_geolocation', [geolocation_zip_code_prefix, geolocation_lat, geolocation_lng] FROM raw_geolocation
        UNION ALL SELECT 'raw_orders', [order_id] FROM raw_orders
        UNION ALL SELECT 'raw_order_items', [order_id, order_item_id] FROM raw_order_items
        UNION ALL SELECT 'raw_order_payments', [order_id, payment_sequential] FROM raw_order_payments
        UNION ALL SELECT 'raw_order_reviews', [review_id, order_id] FROM raw_order_reviews
        UNION ALL SELECT 'raw_products', [product_id] FROM raw_products
        UNION ALL SELECT 'raw_category_translation', [product_category_name] FROM raw_category_translation
    )
    GROUP BY ALL
)
GROUP BY ALL
