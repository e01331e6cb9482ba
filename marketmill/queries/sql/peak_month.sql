SELECT month_start, total_revenue FROM monthly_trend WHERE is_peak
