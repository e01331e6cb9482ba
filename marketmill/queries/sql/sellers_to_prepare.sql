SELECT seller_id, seller_rank, revenue, avg_seller_handling_days, late_rate, avg_review_score,
       count(*) FILTER (month_start IN (SELECT month_start FROM peak_month)) AS peak_month_units,
       count(DISTINCT product_id) FILTER (product_id IN (SELECT product_id FROM top_product_persistence WHERE is_core))
           AS core_products
FROM seller_pareto
JOIN seller_performance USING (seller_id, revenue)
LEFT JOIN live_lines USING (seller_id)
WHERE in_head
GROUP BY ALL
