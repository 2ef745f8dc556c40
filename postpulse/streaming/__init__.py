"""Structured Streaming jobs over reading files arriving in a folder."""
