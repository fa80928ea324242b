"""Readers, writers and input validation."""
