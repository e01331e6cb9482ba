SELECT 'cards' AS panel, position, label, NULL::DOUBLE AS value, shown FROM kpi_cards
UNION ALL
SELECT panel, (row_number() OVER (PARTITION BY panel ORDER BY value DESC, label))::INTEGER AS place, label, value, NULL
FROM (
    SELECT 'top_list_categories' AS panel, 12 AS places, name AS label, revenue::DOUBLE AS value
    FROM revenue_leaders WHERE list = 'top_list_category'
    UNION ALL
    SELECT 'top_categories', 5, name, round(revenue) FROM revenue_leaders WHERE list = 'category' AND revenue_rank <= 5
    UNION ALL SELECT DISTINCT 'pivot_states', 5, customer_state, state_total FROM category_state_pivot
    UNION ALL
    SELECT 'slowest_states', 10, customer_state, round(avg_delivery_days::DECIMAL(30, 10), 3)
    FROM delivery_performance_by_state
    UNION ALL SELECT 'top_sellers', 15, seller_city || ' (' || seller_state || ')', revenue FROM top_sellers
)
QUALIFY place <= places
