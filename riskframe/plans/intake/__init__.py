"""Jobs for ingesting and validating delivered application files."""
