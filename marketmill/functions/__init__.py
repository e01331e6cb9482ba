"""Column-level expression helpers.

Expressions are Spark SQL strings, so the same definition works in DataFrames, streams and catalog views.
"""
