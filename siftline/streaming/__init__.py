"""Structured Streaming versions of the batch jobs, producing the same results."""
