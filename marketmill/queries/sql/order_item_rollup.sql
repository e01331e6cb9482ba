SELECT order_id, count(*) AS item_count, sum(price) AS gross_merchandise_value,
       sum(freight_value) AS freight_value, sum(price + freight_value) AS order_total_value
FROM stg_order_items
GROUP BY ALL
