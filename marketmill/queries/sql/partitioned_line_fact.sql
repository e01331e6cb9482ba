SELECT purchase_date, count(*) AS line_count, count(DISTINCT product_id) AS products,
       count(DISTINCT seller_id) AS sellers, sum(price) AS revenue
FROM fact_order_items
GROUP BY ALL
