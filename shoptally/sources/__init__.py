"""Readers, writers and storage helpers for event files, run records and stored tables."""
