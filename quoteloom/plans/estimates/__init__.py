"""Sketch-based approximate aggregates for histories too large to sort."""
