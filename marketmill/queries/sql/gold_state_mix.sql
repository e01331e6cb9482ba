SELECT state, (row_number() OVER (ORDER BY count(*) DESC, state))::INTEGER AS state_rank, count(*) AS customers,
       customers / sum(customers) OVER () AS share
FROM customer_metrics
WHERE customer_segment = 'gold' AND state IS NOT NULL
GROUP BY state
QUALIFY state_rank <= 5
