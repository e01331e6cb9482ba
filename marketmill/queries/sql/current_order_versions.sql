SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
       try_cast(order_purchase_timestamp AS TIMESTAMP) AS purchased_at,
       try_cast(order_approved_at AS TIMESTAMP) AS approved_at,
       try_cast(order_delivered_carrier_date AS TIMESTAMP) AS delivered_to_carrier_at,
       try_cast(order_delivered_customer_date AS TIMESTAMP) AS delivered_to_customer_at,
       try_cast(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at,
       update_id, changed_at, count(*) OVER (PARTITION BY order_id) AS versions
FROM judged_updates
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
