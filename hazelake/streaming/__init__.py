"""Structured Streaming jobs that incrementally update tables directly from the topic."""
