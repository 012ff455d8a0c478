"""Reports on the event log of the scoring service."""
