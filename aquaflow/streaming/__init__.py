"""Structured Streaming forms of the ingest, rollup, detection and command jobs."""
