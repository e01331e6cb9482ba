SELECT year(month_start)::INTEGER AS year, count(*) AS months, sum(total_revenue) AS revenue
FROM window_months
GROUP BY ALL
