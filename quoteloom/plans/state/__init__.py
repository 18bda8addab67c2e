"""Jobs that build, merge and validate the current-state table."""
