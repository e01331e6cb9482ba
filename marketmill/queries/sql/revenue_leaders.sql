SELECT list, name, (row_number() OVER (PARTITION BY list ORDER BY revenue DESC, name))::INTEGER AS revenue_rank,
       revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY list), 0) AS share
FROM (
    SELECT list, name, coalesce(sum(revenue), 0) AS revenue
    FROM (
        SELECT 'category' AS list, category AS name, revenue FROM category_region_sales
        UNION ALL SELECT 'state', customer_state, revenue FROM category_region_sales
        UNION ALL SELECT 'top_list_category', category, revenue FROM top_products_in_window
    )
    WHERE name IS NOT NULL
    GROUP BY ALL
)
QUALIFY revenue_rank <= if(list = 'top_list_category', 12, 10)
