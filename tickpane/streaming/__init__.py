"""Structured Streaming jobs. Each stores its checkpoints and tables in a single job folder."""
