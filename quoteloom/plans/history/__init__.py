"""Maintenance jobs that keep the quote history complete, compact and ready for analysis."""
