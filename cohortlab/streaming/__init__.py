"""Structured Streaming jobs over arriving visit exports."""
