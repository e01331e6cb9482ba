SELECT * EXCLUDE (allowed),
       if(expectation = 'row_count', tested BETWEEN 90000 AND 120000, unexpected <= allowed * tested) AS success
FROM (
    SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, 'unique' AS expectation,
           count(*) AS tested, count(*) FILTER (copies > 1) AS unexpected, 0.00 AS allowed
    FROM (SELECT count(*) OVER (PARTITION BY order_id) AS copies FROM fact_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'fact_orders', 'order_id', 'not_null', count(*), count(*) - count(order_id), 0 FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'customer_id', 'not_null', count(*), count(*) - count(customer_id), 0
    FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'purchased_at', 'not_null', count(*), count(*) - count(purchased_at), 0
    FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'delivered_to_customer_at', 'not_null', count(*),
                     count(*) - count(delivered_to_customer_at), 0.05
    FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'order_status', 'in_set', count(order_status), count(value), 0
    FROM fact_orders LEFT JOIN unaccepted_values ON value = order_status AND column_name = 'order_status'
    UNION ALL SELECT 'fact_orders', 'order_total_value', 'between', count(order_total_value),
                     count(*) FILTER (order_total_value < 0), 0
    FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'review_score', 'between', count(review_score),
                     count(*) FILTER (review_score NOT BETWEEN 1 AND 5), 0
    FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'actual_delivery_days', 'between', count(actual_delivery_days),
                     count(*) FILTER (actual_delivery_days NOT BETWEEN 0 AND 250), 0
    FROM fact_orders
    UNION ALL SELECT 'fact_orders', '*', 'row_count', count(*), NULL, 0 FROM fact_orders
    UNION ALL SELECT 'fact_order_items', 'order_id,order_item_id', 'compound_unique', count(*),
                     count(*) FILTER (copies > 1), 0
    FROM (SELECT count(*) OVER (PARTITION BY order_id, order_item_id) AS copies FROM fact_order_items)
    UNION ALL SELECT 'fact_order_items', 'product_id', 'not_null', count(*), count(*) - count(product_id), 0
    FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'seller_id', 'not_null', count(*), count(*) - count(seller_id), 0
    FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'price', 'between', count(price), count(*) FILTER (price <= 0), 0
    FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'freight_value', 'between', count(freight_value),
                     count(*) FILTER (freight_value < 0), 0
    FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'total_item_value,price', 'pair_greater', count(*),
                     count(*) - count(*) FILTER (total_item_value >= price), 0
    FROM fact_order_items WHERE coalesce(total_item_value, price) IS NOT NULL
)
