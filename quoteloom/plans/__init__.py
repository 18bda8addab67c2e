"""Batch jobs and reports, one sub-package per subject."""
