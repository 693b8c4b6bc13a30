"""Structured Streaming jobs over landed tables and extracts."""
