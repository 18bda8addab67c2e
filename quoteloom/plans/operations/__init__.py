"""Health monitoring for the API, the topic and the loaders."""
