"""Structured Streaming versions of the ingest and chart jobs."""
