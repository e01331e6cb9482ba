SELECT order_id,
       (delivered_to_customer_at::DATE - purchased_at::DATE)::INTEGER AS actual_delivery_days,
       (estimated_delivery_at::DATE - purchased_at::DATE)::INTEGER AS estimated_delivery_days,
       (delivered_to_customer_at::DATE - estimated_delivery_at::DATE)::INTEGER AS delivery_delay_days,
       delivered_to_customer_at > coalesce(estimated_delivery_at, TIMESTAMP 'infinity') AS is_late,
       (approved_at::DATE - purchased_at::DATE)::INTEGER AS approval_days,
       (delivered_to_carrier_at::DATE - approved_at::DATE)::INTEGER AS seller_handling_days,
       (delivered_to_customer_at::DATE - delivered_to_carrier_at::DATE)::INTEGER AS carrier_transit_days
FROM stg_orders
