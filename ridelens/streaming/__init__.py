"""Structured Streaming versions of the running trip and word reports."""
