"""Jobs for curating scanned pages."""
