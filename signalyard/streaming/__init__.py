"""Structured Streaming jobs over the price topic."""
