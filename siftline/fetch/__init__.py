"""Fetch one record per key from an unreliable service, running the requests on the executors."""
