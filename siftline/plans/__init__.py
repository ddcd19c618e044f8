"""Batch jobs and queries, one module per data domain."""
