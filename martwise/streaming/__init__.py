"""Structured Streaming ingest into the warehouse and running aggregates."""
