"""Predefined queries. Each takes a SparkSession and a directory of raw Parquet tables, and returns a DataFrame.

Monetary amounts are returned as doubles. Queries that run a full job write to scratch space; to persist a job's
output, call it from :mod:`marketmill.plans` with your own target.
"""
