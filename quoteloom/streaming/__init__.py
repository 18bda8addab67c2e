"""Structured Streaming jobs, with one subpackage per domain."""
