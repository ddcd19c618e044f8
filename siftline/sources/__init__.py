"""Readers and writers for CSV, JSON and Parquet."""
