"""Shared utilities for optimizer hints, skewed joins, and materializing intermediate results."""
