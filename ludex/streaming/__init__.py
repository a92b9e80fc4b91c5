"""Structured Streaming jobs over the landing zone of dump records."""
