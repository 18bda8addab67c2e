"""A quality classifier trained without manual labels."""
