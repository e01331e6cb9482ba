SELECT * EXCLUDE (slow_rank, fast_rank, is_hotspot) FROM delivery_state_ranking WHERE is_hotspot
