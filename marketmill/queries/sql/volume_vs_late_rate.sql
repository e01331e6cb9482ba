SELECT month_start, orders, 100 * late_delivery_rate AS late_percent,
       month_start IN (SELECT month_start FROM worst_late_month) AS is_worst
FROM window_months
