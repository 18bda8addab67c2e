"""Jobs that publish to the topic, or consume and route its messages."""
