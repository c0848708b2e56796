"""Structured Streaming jobs that incrementally ingest Parquet extracts."""
