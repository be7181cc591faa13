"""Descriptive analyses of drift, baseline measurements, lifetimes and lab utilization."""
