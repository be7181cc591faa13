"""Readers and writers for directory trees, workbooks, sheets, Parquet tables and CSV."""
