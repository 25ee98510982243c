"""Publish the unified dataset to downstream consumers."""
