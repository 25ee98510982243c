"""Reusable views of cards and cardholders."""
