"""Personal data (PII) detection and redaction using only Spark built-in functions."""
