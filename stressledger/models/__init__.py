"""Statistical models of device lifetime, degradation and failure.

Spark aggregates the data into bounded-size statistics; only those are collected to the driver.
"""
