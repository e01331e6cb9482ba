SELECT month_start, customer_state, count(*) AS delivered_orders, avg(actual_delivery_days) AS avg_delivery_days,
       avg(carrier_transit_days) AS avg_carrier_transit_days, avg(is_late::INTEGER) AS late_rate,
       if(lag(month_start) OVER state + INTERVAL 1 MONTH = month_start, lag(late_rate) OVER state, NULL)
           AS previous_late_rate,
       sum(count(*) FILTER (is_late)) OVER nation / sum(delivered_orders) OVER nation AS national_late_rate
FROM arrived_orders
WHERE purchase_date IS NOT NULL
GROUP BY month_start, customer_state
WINDOW state AS (PARTITION BY customer_state ORDER BY month_start), nation AS (PARTITION BY month_start)
