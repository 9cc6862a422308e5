"""Structured Streaming jobs: ingestion, deletion and a live dashboard."""
