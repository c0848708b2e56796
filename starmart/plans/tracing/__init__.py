"""Intermediate results of each layer, for tracing where a row was dropped or a value changed."""
