SELECT month_start, late_delivery_rate FROM window_months ORDER BY late_delivery_rate DESC, month_start LIMIT 1
