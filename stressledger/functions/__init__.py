"""Scalar column functions built from native Spark expressions.

Each function takes column names (or any SQL expression) and returns a `Column`. No Python UDFs
run on the executors.
"""
