SELECT order_id, order_item_id, customer_id, product_id, seller_id, purchased_at::DATE AS purchase_date,
       order_status, shipping_limit_at, price, freight_value, price + freight_value AS total_item_value
FROM stg_order_items
JOIN stg_orders USING (order_id)
