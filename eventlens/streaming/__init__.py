"""Structured Streaming building blocks shared by the jobs."""
