SELECT *, if(failures > 0, 'error', 'pass') AS status
FROM (
    SELECT table_name, column_name, 'not_null' AS check_name, failures
    FROM (
        SELECT 'dim_date' AS table_name,
               count(*) - count(COLUMNS(['date_day']))
        FROM dim_date
        UNION ALL BY NAME
        SELECT 'dim_customers' AS table_name,
               count(*) - count(COLUMNS(['customer_id', 'customer_unique_id']))
        FROM dim_customers
        UNION ALL BY NAME
        SELECT 'dim_sellers' AS table_name,
               count(*) - count(COLUMNS(['seller_id']))
        FROM dim_sellers
        UNION ALL BY NAME
        SELECT 'dim_products' AS table_name,
               count(*) - count(COLUMNS(['product_id', 'category']))
        FROM dim_products
        UNION ALL BY NAME
        SELECT 'fact_order_items' AS table_name,
               count(*) - count(COLUMNS(['order_id', 'product_id', 'seller_id', 'customer_id', 'purchase_date',
                                         'total_item_value']))
        FROM fact_order_items
        UNION ALL BY NAME
        SELECT 'fact_orders' AS table_name,
               count(*) - count(COLUMNS(['order_id', 'customer_id', 'order_status', 'purchase_date']))
        FROM fact_orders
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL SELECT 'dim_date', 'date_day', 'unique', count(key)
    FROM (SELECT date_day AS key FROM dim_date GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', count(key)
    FROM (SELECT customer_id AS key FROM dim_customers GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_sellers', 'seller_id', 'unique', count(key)
    FROM (SELECT seller_id AS key FROM dim_sellers GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_products', 'product_id', 'unique', count(key)
    FROM (SELECT product_id AS key FROM dim_products GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'fact_orders', 'order_id', 'unique', count(key)
    FROM (SELECT order_id AS key FROM fact_orders GROUP BY key HAVING count(*) > 1)
    UNION ALL SELECT 'fact_order_items', 'order_id,order_item_id', 'unique_combination', count(*)
    FROM (SELECT 1 FROM fact_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_order_items', 'order_id', 'relationships', count(order_id)
    FROM fact_order_items ANTI JOIN fact_orders USING (order_id)
    UNION ALL SELECT 'fact_order_items', 'product_id', 'relationships', count(product_id)
    FROM fact_order_items ANTI JOIN dim_products USING (product_id)
    UNION ALL SELECT 'fact_order_items', 'seller_id', 'relationships', count(seller_id)
    FROM fact_order_items ANTI JOIN dim_sellers USING (seller_id)
    UNION ALL SELECT 'fact_order_items', 'customer_id', 'relationships', count(customer_id)
    FROM fact_order_items ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fact_order_items', 'purchase_date', 'relationships', count(purchase_date)
    FROM fact_order_items ANTI JOIN dim_date ON date_day = purchase_date
    UNION ALL SELECT 'fact_orders', 'customer_id', 'relationships', count(customer_id)
    FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
)
