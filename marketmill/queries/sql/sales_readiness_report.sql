SELECT 'peak_month' AS kpi, coalesce(strftime(max(month_start), '%Y-%m'), '') AS entry, NULL::DOUBLE AS value
FROM peak_month
UNION ALL SELECT 'peak_month_revenue', '', max(total_revenue) FROM peak_month
UNION ALL SELECT 'total_revenue_2017', '', coalesce(max(revenue), 0) FROM revenue_by_year WHERE year = 2017
UNION ALL SELECT 'total_revenue_2018_ytd', '', coalesce(max(revenue), 0) FROM revenue_by_year WHERE year = 2018
UNION ALL SELECT 'strongest_month_of_year', '', max(month_of_year) FROM seasonality WHERE strength_rank = 1
UNION ALL SELECT 'products_ever_in_top50', '', listed_products FROM top_product_core
UNION ALL SELECT 'products_in_top50_6plus_months', '', core_products FROM top_product_core
UNION ALL
SELECT CASE list WHEN 'state' THEN 'top_states_revenue_share' WHEN 'category' THEN 'top_categories_overall'
                 ELSE 'top50_categories' END,
       name, if(list = 'state', share, revenue)
FROM revenue_leaders WHERE revenue_rank <= 5
UNION ALL SELECT 'segments', customer_segment || '.customers', customers FROM segment_summary
UNION ALL SELECT 'segments', customer_segment || '.revenue_share', revenue_share FROM segment_summary
UNION ALL SELECT 'segments', customer_segment || '.avg_ltv', avg_ltv FROM segment_summary
UNION ALL SELECT 'repeat_customer_rate', '', repeat_rate FROM repeat_customer_rate
UNION ALL SELECT 'gold_customers', '', customers FROM segment_contribution
UNION ALL SELECT 'gold_revenue_share', '', revenue_share FROM segment_contribution
UNION ALL SELECT 'gold_top_states', state, share FROM gold_state_mix
UNION ALL SELECT 'gold_top_categories', category, revenue FROM gold_top_categories WHERE category_rank <= 5
UNION ALL SELECT 'sellers_for_80pct_revenue', '', count(*) FROM seller_pareto WHERE in_head
UNION ALL SELECT 'seller_count', '', count(*) FROM seller_pareto
