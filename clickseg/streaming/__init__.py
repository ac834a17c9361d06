"""Structured Streaming jobs over the daily event feed."""
