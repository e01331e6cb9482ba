SELECT customer_state, count(*) AS delivered_orders,
       avg(actual_delivery_days) AS avg_delivery_days, avg(estimated_delivery_days) AS avg_estimated_days,
       count(*) FILTER (is_late) / delivered_orders AS late_rate,
       avg(delivery_delay_days) FILTER (is_late) AS avg_days_late_when_late,
       avg(seller_handling_days) AS avg_seller_handling_days, avg(carrier_transit_days) AS avg_carrier_transit_days,
       avg(freight_value) AS avg_freight_value, avg(review_score) AS avg_review_score
FROM arrived_orders
GROUP BY customer_state
