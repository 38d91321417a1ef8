"""Incremental reports on Structured Streaming (`incremental`)."""
