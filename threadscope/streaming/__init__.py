"""Structured Streaming versions of the comment jobs."""
