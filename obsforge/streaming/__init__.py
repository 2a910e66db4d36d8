"""Structured Streaming versions of ingestion, validation, enrichment and monitoring."""
