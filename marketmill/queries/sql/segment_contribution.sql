SELECT coalesce(max(customers), 0) AS customers, if(count(*) = 0, 0, max(revenue_share)) AS revenue_share
FROM segment_summary
WHERE customer_segment = 'gold'
