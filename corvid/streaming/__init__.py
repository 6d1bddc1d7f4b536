"""Structured Streaming jobs over sentence streams."""
