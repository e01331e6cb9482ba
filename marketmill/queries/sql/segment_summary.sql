SELECT customer_segment, count(*) AS customers, sum(lifetime_value) AS revenue, avg(lifetime_value) AS avg_ltv,
       avg(order_count) AS avg_orders, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       customers / sum(customers) OVER () AS customer_share, count(*) FILTER (order_count > 1) AS repeat_customers
FROM customer_metrics
GROUP BY customer_segment
