"""Data profiling and feature selection for the application table."""
