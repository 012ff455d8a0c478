"""Training, comparison, tuning and promotion of credit default models."""
