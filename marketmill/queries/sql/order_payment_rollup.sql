SELECT order_id, sum(payment_value) AS payment_value, max(payment_installments) AS max_installments,
       min(payment_type) AS primary_payment_type
FROM stg_order_payments
GROUP BY ALL
