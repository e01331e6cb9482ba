SELECT dataset, row_count, column_count::INTEGER AS column_count, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'monthly_sales' AS dataset, count(*) AS row_count, 10 AS column_count, sum(total_revenue) AS total
    FROM window_months
    UNION ALL SELECT 'top50_products_by_month', count(*), 8, sum(revenue) FROM top_products_in_window
    UNION ALL
    SELECT 'category_by_state_revenue', count(DISTINCT category), 1 + count(DISTINCT customer_state),
           sum(filled_revenue)::BIGINT
    FROM category_state_pivot
    UNION ALL SELECT 'customer_segments', count(*), 7, sum(revenue) FROM segment_summary
    UNION ALL SELECT 'gold_customer_categories', count(*), 2, sum(revenue) FROM gold_top_categories
    UNION ALL SELECT 'top50_sellers', count(*), 11, sum(revenue) FROM top_sellers
    UNION ALL SELECT 'delivery_by_state', count(*), 10, sum(delivered_orders)::BIGINT FROM delivery_performance_by_state
)
