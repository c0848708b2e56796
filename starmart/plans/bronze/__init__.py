"""Bronze layer: ingest source system files and API responses as tables."""
