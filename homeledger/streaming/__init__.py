"""Structured Streaming: topic streams, bronze ingestion and running aggregates."""
