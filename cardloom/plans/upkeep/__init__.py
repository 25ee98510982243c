"""Incrementally update a stored unified table without a full rebuild."""
