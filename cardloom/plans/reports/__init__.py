"""Fraud and spending reports on enriched transactions."""
