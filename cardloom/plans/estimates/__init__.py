"""Approximate aggregates from compact, mergeable sketches, for feeds too large to count exactly."""
