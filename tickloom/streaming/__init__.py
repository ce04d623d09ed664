"""Structured Streaming job builders; each takes a streaming DataFrame and returns a `Job`."""
