"""Readers for incident tables, raw CSV exports and generated data."""
