SELECT count(*) AS customers, count(*) FILTER (order_count > 1) AS repeat_customers,
       repeat_customers / nullif(customers, 0) AS repeat_rate
FROM customer_lifetime_value
