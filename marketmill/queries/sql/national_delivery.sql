SELECT avg(actual_delivery_days) AS avg_delivery_days, avg(estimated_delivery_days) AS avg_estimated_days,
       count(*) FILTER (is_late) / nullif(count(delivered_to_customer_at), 0) AS late_rate,
       avg(approval_days) AS avg_approval_days, avg(seller_handling_days) AS avg_seller_handling_days,
       avg(carrier_transit_days) AS avg_carrier_transit_days
FROM fact_orders
WHERE order_status = 'delivered'
