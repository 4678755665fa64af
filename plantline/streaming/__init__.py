"""Structured Streaming versions of the periodic loads."""
