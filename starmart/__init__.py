"""Build a validated star schema and reports from raw marketplace extracts with Spark."""
