"""Operators: validation, dedup, quality, profiling and time-series building blocks."""
