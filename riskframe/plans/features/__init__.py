"""Jobs for building splits, contracts and feature vectors from raw applications."""
