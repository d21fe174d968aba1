"""Structured Streaming jobs: publishing, ingestion and incrementally updated tables."""
