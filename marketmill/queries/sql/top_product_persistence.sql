SELECT product_id, category, count(*) AS months_in_top50, months_in_top50 >= 6 AS is_core,
       min(revenue_rank) FILTER (month_start IN (SELECT month_start FROM peak_month)) AS peak_month_rank
FROM top_products_in_window
WHERE product_id IS NOT NULL
GROUP BY product_id, category
