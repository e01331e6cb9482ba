SELECT *, (max(last_purchase_date) OVER () - last_purchase_date)::INTEGER AS recency_days,
       (ntile(4) OVER (ORDER BY last_purchase_date, customer_unique_id))::INTEGER AS r_score,
       (ntile(4) OVER (ORDER BY order_count, customer_unique_id))::INTEGER AS f_score,
       (ntile(4) OVER (ORDER BY lifetime_value, customer_unique_id))::INTEGER AS m_score,
       CASE WHEN m_score = 4 AND r_score >= 3 THEN 'gold'
            WHEN m_score >= 3 AND r_score >= 2 THEN 'silver'
            WHEN order_count > 1 THEN 'repeat'
            WHEN r_score = 1 THEN 'lapsed'
            ELSE 'standard' END AS customer_segment
FROM customer_lifetime_value
