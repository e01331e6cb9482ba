SELECT month(month_start)::INTEGER AS month_of_year, avg(total_revenue) AS mean_revenue,
       (row_number() OVER (ORDER BY mean_revenue DESC, month_of_year))::INTEGER AS strength_rank
FROM window_months
GROUP BY month_of_year
