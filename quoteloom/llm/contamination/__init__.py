"""Benchmark contamination detection for training documents."""
