"""Structured Streaming jobs over the response stream."""
