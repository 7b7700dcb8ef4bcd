"""Structured Streaming jobs: ingest, alert routing and live counters."""
