"""Jobs for curating borrower-written loan descriptions."""
