"""Structured Streaming versions of the load and report jobs."""
