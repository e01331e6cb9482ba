"""Structured Streaming jobs that update stored tables as orders, line items, payments and reviews arrive."""
