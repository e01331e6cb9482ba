SELECT seller_id, state AS seller_state, city AS seller_city, measures.* EXCLUDE (seller_id)
FROM stg_sellers
LEFT JOIN (
    SELECT seller_id, count(*) AS units_sold, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
           count(DISTINCT product_id) AS distinct_products,
           avg(seller_handling_days) FILTER (order_status = 'delivered') AS avg_seller_handling_days,
           avg((is_late IS TRUE)::INTEGER) FILTER (order_status = 'delivered') AS late_rate,
           avg(review_score) FILTER (order_status = 'delivered') AS avg_review_score
    FROM live_lines
    JOIN fact_orders USING (order_id, order_status)
    GROUP BY ALL
) AS measures USING (seller_id)
