"""Typed loads, JSON ingest and versioned writes."""
