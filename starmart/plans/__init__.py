"""Marketplace jobs by subject area. A `.sql` file next to a job holds the equivalent SQL query."""
