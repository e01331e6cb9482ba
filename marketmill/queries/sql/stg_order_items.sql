SELECT order_id, order_item_id::INTEGER AS order_item_id, product_id, seller_id,
       shipping_limit_date::TIMESTAMP AS shipping_limit_at,
       price::DECIMAL(18, 2) AS price, freight_value::DECIMAL(18, 2) AS freight_value
FROM raw_order_items
