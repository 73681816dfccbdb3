"""Whole jobs over a folder of incident tables."""
