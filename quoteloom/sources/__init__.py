"""Data sources: stored datasets, topics, landed API responses and replays."""
