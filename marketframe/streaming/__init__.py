"""Structured Streaming jobs over the tick feed and balance answers."""
