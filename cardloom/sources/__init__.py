"""Readers for the bank's tables, CSV exports and JSON files."""
