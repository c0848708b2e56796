"""Logistics reporting: delivery times, shipping distances and the impact of delays."""
