"""Structured Streaming jobs: bronze ingest, silver cleaning, gold aggregation."""
