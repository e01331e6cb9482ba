SELECT list_position(['peak_month', 'peak_month_revenue', 'repeat_customer_rate', 'gold_revenue_share',
                      'national_avg_delivery_days', 'national_late_rate'], kpi) AS position,
       kpi AS label,
       CASE position WHEN 1 THEN nullif(entry, '')
                     WHEN 2 THEN format('R$ {:,}', round(value::DECIMAL(30, 10))::BIGINT)
                     WHEN 5 THEN round(round(value::DECIMAL(30, 10), 2), 1)::VARCHAR
                     ELSE round(round(value::DECIMAL(30, 10), 4) * 100, 1) || '%' END AS shown
FROM (FROM sales_readiness_report UNION ALL FROM delivery_readiness_report)
WHERE position IS NOT NULL
