"""Reusable DataFrame operators that give exact results and keep partitions balanced on skewed data."""
