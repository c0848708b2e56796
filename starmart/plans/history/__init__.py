"""Incremental loads and history-tracking tables."""
