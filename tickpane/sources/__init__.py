"""Data sources: stored tables, topics and heartbeat streams."""
