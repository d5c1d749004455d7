"""Structured Streaming jobs: continuous event-log ingest."""
