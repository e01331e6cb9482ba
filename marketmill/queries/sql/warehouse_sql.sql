SELECT date_trunc('week', purchase_date)::DATE AS week_start, primary_payment_type, count(*) AS orders,
       sum(payment_value) AS paid, avg(max_installments) AS avg_installments
FROM fact_orders
WHERE year(purchase_date) BETWEEN 2016 AND 2018
GROUP BY ALL
