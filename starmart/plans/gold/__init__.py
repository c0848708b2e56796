"""Gold layer: a star schema with four dimensions and a fact table with one row per item sold."""
