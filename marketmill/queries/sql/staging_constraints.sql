SELECT *, if(failures > 0, 'error', 'pass') AS status
FROM (
    SELECT table_name, column_name, 'not_null' AS check_name, failures
    FROM (
        SELECT 'stg_customers' AS table_name,
               count(*) - count(COLUMNS(['customer_id', 'customer_unique_id', 'state']))
        FROM stg_customers
        UNION ALL BY NAME
        SELECT 'stg_sellers' AS table_name,
               count(*) - count(COLUMNS(['seller_id']))
        FROM stg_sellers
        UNION ALL BY NAME
        SELECT 'stg_geolocation' AS table_name,
               count(*) - count(COLUMNS(['zip_code_prefix']))
        FROM stg_geolocation
        UNION ALL BY NAME
        SELECT 'stg_products' AS table_name,
               count(*) - count(COLUMNS(['product_id', 'category']))
        FROM stg_products
        UNION ALL BY NAME
        SELECT 'stg_orders' AS table_name,
               count(*) - count(COLUMNS(['order_id', 'customer_id', 'purchased_at']))
        FROM stg_orders
        UNION ALL BY NAME
        SELECT 'stg_order_items' AS table_name,
               count(*) - count(COLUMNS(['order_id', 'product_id', 'seller_id', 'price']))
        FROM stg_order_items
        UNION ALL BY NAME
        SELECT 'stg_order_payments' AS table_name,
               count(*) - count(COLUMNS(['order_id']))
        FROM stg_order_payments
        UNION ALL BY NAME
        SELECT 'stg_order_reviews' AS table_name,
               count(*) - count(COLUMNS(['order_id']))
        FROM stg_order_reviews
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', count(key)
    FROM (SELECT customer_id AS key FROM stg_customers GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'stg_sellers', 'seller_id', 'unique', count(key)
    FROM (SELECT seller_id AS key FROM stg_sellers GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'stg_geolocation', 'zip_code_prefix', 'unique', count(key)
    FROM (SELECT zip_code_prefix AS key FROM stg_geolocation GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'stg_products', 'product_id', 'unique', count(key)
    FROM (SELECT product_id AS key FROM stg_products GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'stg_orders', 'order_id', 'unique', count(key)
    FROM (SELECT order_id AS key FROM stg_orders GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'stg_order_reviews', 'order_id', 'unique', count(key)
    FROM (SELECT order_id AS key FROM stg_order_reviews GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'stg_order_items', 'order_id,order_item_id', 'unique_combination', count(*)
    FROM duplicate_keys WHERE table_name = 'stg_order_items'
    UNION ALL
    SELECT table_name, column_name, 'relationships', coalesce(sum(row_count) FILTER (problem = 'orphan'), 0)::BIGINT
    FROM (VALUES ('stg_orders', 'customer_id'), ('stg_order_items', 'order_id'), ('stg_order_items', 'product_id'),
                 ('stg_order_items', 'seller_id')) AS links(table_name, column_name)
    LEFT JOIN orphan_references USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'accepted_values', count(value)
    FROM (VALUES ('stg_orders', 'order_status'), ('stg_order_payments', 'payment_type'),
                 ('stg_order_reviews', 'review_score')) AS lists(table_name, column_name)
    LEFT JOIN unaccepted_values USING (table_name, column_name)
    GROUP BY ALL
)
