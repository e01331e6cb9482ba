SELECT seller_id, seller_rank, revenue, so_far / total AS cum_share,
       seller_rank <= 1 + count(*) FILTER (so_far * 5 * sign(total) <= abs(total) * 4) OVER () AS in_head
FROM (
    SELECT seller_id, revenue, row_number() OVER ranking AS seller_rank, sum(revenue) OVER ranking AS so_far,
           nullif(sum(revenue) OVER (), 0) AS total
    FROM seller_performance
    WHERE revenue IS NOT NULL
    WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
)
