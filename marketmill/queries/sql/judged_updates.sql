-- A time is sound when it comes back unchanged from being parsed and printed.
SELECT *, count(*) AS copies,
       CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN coalesce(lower(trim(order_status, ' ')), '') NOT IN (
                'delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'
            ) THEN 'bad_status'
            WHEN order_purchase_timestamp IS NULL THEN 'missing_purchase_time'
            WHEN list_bool_or([
                written IS DISTINCT FROM strftime(try_strptime(written, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                FOR written IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                                order_delivered_customer_date, order_estimated_delivery_date]
            ]) THEN 'bad_time'
            ELSE 'accepted' END AS verdict
FROM raw_order_updates
GROUP BY ALL
