"""Structured Streaming jobs for the change feed and export files."""
