"""Sums, bucket and window aggregations, and lateness reports for feeds of integer readings."""
