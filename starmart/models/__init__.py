"""Prediction and clustering models trained on the silver tables.

Models evaluated on a time-based holdout train only on purchases before their `split` date.
"""

DEFAULT_SPLIT = "2024-07-01"
