SELECT customer_unique_id, order_count, lifetime_value, last_purchase_date, recency_days, r_score, f_score, m_score
FROM customer_metrics
