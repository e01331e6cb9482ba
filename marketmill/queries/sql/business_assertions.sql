SELECT check_name, table_name, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN tolerated > 0 THEN 'warn' ELSE 'error' END AS status,
       if(failures > tolerated, 'error', status) AS strict_status
FROM (
    SELECT rule AS check_name, 'fact_orders' AS table_name, count(order_id) AS failures, tolerated
    FROM (VALUES ('non_negative_money', 0), ('delivery_after_purchase', 0), ('delivered_has_date', 20))
        AS rules(rule, tolerated)
    LEFT JOIN order_rule_violations USING (rule)
    GROUP BY ALL
    UNION ALL SELECT 'payments_reconcile', 'fact_orders', count(*), 1000 FROM payment_reconciliation
    UNION ALL
    SELECT 'rank_bounds', 'top_products_monthly', count(*), 0
    FROM top_products_monthly WHERE revenue_rank NOT BETWEEN 1 AND 50
)
