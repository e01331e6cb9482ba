SELECT now.month_start, now.orders, now.total_revenue,
       sum(now.total_revenue) OVER (PARTITION BY year(now.month_start)) AS year_revenue,
       avg(now.total_revenue) OVER (PARTITION BY month(now.month_start)) AS month_of_year_mean,
       now.total_revenue / nullif(earlier.total_revenue, 0) - 1 AS yearly_growth,
       row_number() OVER (ORDER BY now.total_revenue DESC, now.month_start) = 1 AS is_peak
FROM window_months AS now
LEFT JOIN window_months AS earlier ON earlier.month_start + INTERVAL 1 YEAR = now.month_start
