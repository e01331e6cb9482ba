SELECT month_start, category, state, sum(price) AS revenue
FROM fact_order_items
JOIN dim_date ON date_day = purchase_date
JOIN dim_products USING (product_id)
JOIN stg_customers USING (customer_id)
GROUP BY ALL
