"""Quoteloom: loading and analysing streams of market snapshots on Apache Spark."""

__version__ = "0.1.0"
