"""Readers and writers: CSV, Parquet, JDBC, and the shared scratch folder."""
