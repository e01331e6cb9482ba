"""Models trained on warehouse data for hub placement, delivery estimates, risk, demand forecasts and offers."""
