SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS customers,
       max(customers) FILTER (months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
       customers / cohort_size AS retention, sum(order_total_value) AS revenue
FROM (
    SELECT *, min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM live_orders
    WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
)
GROUP BY cohort_month, months_since
