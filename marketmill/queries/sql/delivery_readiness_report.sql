SELECT 'national_avg_delivery_days' AS kpi, '' AS entry, avg_delivery_days AS value FROM national_delivery
UNION ALL SELECT 'national_late_rate', '', late_rate FROM national_delivery
UNION ALL SELECT 'national_leg_days', 'approval', avg_approval_days FROM national_delivery
UNION ALL SELECT 'national_leg_days', 'seller', avg_seller_handling_days FROM national_delivery
UNION ALL SELECT 'national_leg_days', 'carrier', avg_carrier_transit_days FROM national_delivery
UNION ALL SELECT 'avg_estimated_vs_actual_days', 'est', avg_estimated_days FROM national_delivery
UNION ALL SELECT 'avg_estimated_vs_actual_days', 'act', avg_delivery_days FROM national_delivery
UNION ALL SELECT 'slowest_states', customer_state, avg_delivery_days FROM slowest_states
UNION ALL SELECT 'fastest_states', customer_state, avg_delivery_days FROM fastest_states
UNION ALL SELECT 'highest_late_rate_states', customer_state, late_rate FROM late_state_hotspots WHERE late_rank <= 5
UNION ALL SELECT 'avg_review_on_time_vs_late', is_late::VARCHAR, avg_review FROM review_by_lateness
UNION ALL SELECT 'worst_late_month', coalesce(strftime(max(month_start), '%Y-%m'), ''), NULL FROM worst_late_month
UNION ALL SELECT 'worst_late_month_rate', '', max(late_delivery_rate) FROM worst_late_month
