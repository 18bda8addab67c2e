"""Jobs that write a stream of parsed quotes in overwrite, append or upsert mode."""
