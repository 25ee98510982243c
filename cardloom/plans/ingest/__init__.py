"""Ingestion and validation of raw CSV exports, label files and code lists."""
