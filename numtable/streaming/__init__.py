"""Structured Streaming jobs: exactly-once ingest and stateful aggregation of reading streams."""
