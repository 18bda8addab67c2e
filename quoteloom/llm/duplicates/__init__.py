"""Near-duplicate detection with b-bit MinHash."""
