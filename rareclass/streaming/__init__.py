"""Structured Streaming jobs: ingest export files, score new sales."""
