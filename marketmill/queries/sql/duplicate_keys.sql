SELECT *, count(*) AS n
FROM (
    SELECT 'raw_order_reviews' AS table_name, 'review_id' AS key_name, review_id AS value_1, NULL::VARCHAR AS value_2
    FROM raw_order_reviews WHERE review_id IS NOT NULL
    UNION ALL SELECT 'raw_order_reviews', 'order_id', order_id, NULL FROM raw_order_reviews WHERE order_id IS NOT NULL
    UNION ALL SELECT 'raw_order_reviews', 'review_id,order_id', review_id, order_id FROM raw_order_reviews
    UNION ALL SELECT 'stg_order_items', 'order_id,order_item_id', order_id, order_item_id::VARCHAR FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_payments', 'order_id,payment_sequential', order_id, payment_sequential::VARCHAR
    FROM stg_order_payments
)
GROUP BY ALL
HAVING n > 1
