"""Job entry points that run against a data directory.

Every job takes a Spark session and the directory containing the source tables, and returns a
DataFrame. Jobs that write output also take `out_dir`, which defaults to a scratch directory that
exists for the lifetime of the Spark application.
"""
