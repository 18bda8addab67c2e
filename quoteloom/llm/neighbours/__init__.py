"""Approximate nearest neighbour search using multi-probe p-stable locality-sensitive hashing (LSH)."""
