"""Buyer analytics. A buyer is identified by `customer_unique_id` and may have several accounts."""
