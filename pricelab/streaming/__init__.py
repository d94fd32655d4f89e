"""Structured Streaming versions of ingestion, indicators and history loads."""
