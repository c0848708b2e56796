"""Silver layer: typed, standardised extracts, deduplicated to one row per entity."""
