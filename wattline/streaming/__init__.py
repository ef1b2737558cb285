"""Structured Streaming jobs over the raw load feeds."""
