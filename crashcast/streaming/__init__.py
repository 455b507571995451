"""Structured Streaming jobs over arriving accident records and export files."""
