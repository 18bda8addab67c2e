"""Streaming analytics that are updated after every micro-batch."""
