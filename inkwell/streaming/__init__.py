"""Structured Streaming jobs over the raw event log."""
