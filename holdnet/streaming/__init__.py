"""Structured Streaming jobs for the stake change feed and new investment dumps."""
