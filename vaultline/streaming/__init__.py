"""Structured Streaming jobs over the transaction feeds."""
