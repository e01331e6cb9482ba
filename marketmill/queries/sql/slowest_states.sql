SELECT customer_state, avg_delivery_days, slow_rank FROM delivery_state_ranking WHERE slow_rank <= 5
