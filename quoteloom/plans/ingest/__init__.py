"""Parsing of message and API response payloads into typed rows, and serialization back to payloads."""
