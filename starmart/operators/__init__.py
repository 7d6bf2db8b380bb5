"""Spark operators: surrogate keys, lookups, counting, quality, sketches."""
