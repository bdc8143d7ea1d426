"""Continuous versions of the ingest jobs (Structured Streaming)."""
