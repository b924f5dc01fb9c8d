"""Structured Streaming jobs whose final output is independent of arrival order, batch size and restarts."""
