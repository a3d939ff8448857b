"""Structured Streaming jobs: change feeds, typed ingest and incrementally maintained datasets."""
