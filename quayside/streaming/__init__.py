"""Structured Streaming versions of the landing and counting jobs."""
