"""Validation and scoring of requests and applications."""
