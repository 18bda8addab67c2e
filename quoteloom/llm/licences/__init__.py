"""Detect licence texts and notices in documents."""
