"""Structured Streaming jobs: ingest, running roll-ups, validation and scoring."""
