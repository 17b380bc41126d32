"""Structured Streaming jobs over arriving mail and the scoring log."""
