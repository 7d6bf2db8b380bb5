"""Structured Streaming jobs that stage and count feed files as they land."""
