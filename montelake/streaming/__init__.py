"""Structured Streaming jobs over arriving trial files."""
