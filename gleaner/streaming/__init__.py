"""Structured Streaming jobs: queue drain, continuous ingest, running counts."""
