SELECT order_id, payment_sequential::INTEGER AS payment_sequential, lower(trim(payment_type, ' ')) AS payment_type,
       payment_installments::INTEGER AS payment_installments, payment_value::DECIMAL(18, 2) AS payment_value
FROM raw_order_payments
