SELECT seller_performance.*, cum_share, seller_rank
FROM seller_performance
JOIN seller_pareto USING (seller_id)
WHERE seller_rank <= 50
