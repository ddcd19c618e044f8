"""Siftline: turn messy files and API responses into validated datasets with Apache Spark."""

__version__ = "0.1.0"
