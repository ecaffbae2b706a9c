"""Structured Streaming jobs over the encounter intake submissions."""
