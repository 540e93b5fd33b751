"""Structured Streaming jobs that keep results current as input arrives."""
