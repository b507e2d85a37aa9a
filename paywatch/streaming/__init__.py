"""Structured Streaming jobs over arriving payment files."""
