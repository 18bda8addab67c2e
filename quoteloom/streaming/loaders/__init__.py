"""Jobs that load the topic into the history and current-state tables."""
