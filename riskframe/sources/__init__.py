"""Readers and writers: tables, delivered files, logs and published outputs."""
