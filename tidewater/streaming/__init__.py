"""Structured Streaming jobs: the configured outputs of the message stream."""
