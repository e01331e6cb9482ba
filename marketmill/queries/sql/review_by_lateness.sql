SELECT is_late, count(*) AS orders, avg(review_score) AS avg_review, avg(delivery_delay_days) AS avg_delay_days
FROM arrived_orders
WHERE review_score IS NOT NULL
GROUP BY ALL
