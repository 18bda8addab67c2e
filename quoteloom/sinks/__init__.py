"""Sinks for atomically updated Parquet tables and for relational tables."""
