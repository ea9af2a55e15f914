"""Structured Streaming jobs: incremental ingest, deduplication, merges and windowed sales."""
