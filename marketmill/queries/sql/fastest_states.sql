SELECT customer_state, avg_delivery_days, fast_rank FROM delivery_state_ranking WHERE fast_rank <= 3
