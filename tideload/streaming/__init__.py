"""Continuous ingestion with Structured Streaming, using the same targets as batch jobs."""
