SELECT *, round(coalesce(revenue, 0)) AS filled_revenue,
       sum(filled_revenue) OVER (PARTITION BY customer_state) AS state_total
FROM (
    SELECT categories.name AS category, states.name AS customer_state,
           categories.revenue_rank AS category_rank, states.revenue_rank AS state_rank,
           (SELECT sum(revenue) FROM category_region_sales AS cell
            WHERE cell.category = categories.name AND cell.customer_state = states.name) AS revenue
    FROM revenue_leaders AS categories
    JOIN revenue_leaders AS states ON states.list = 'state' AND states.revenue_rank <= 5
    WHERE categories.list = 'category' AND categories.revenue_rank <= 8
)
