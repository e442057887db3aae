"""Live bar feed: dedup, hourly roll-up and trade events as Structured Streaming jobs."""
