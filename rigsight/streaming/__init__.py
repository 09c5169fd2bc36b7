"""Structured Streaming versions of the ingest, enrich and publish jobs."""
