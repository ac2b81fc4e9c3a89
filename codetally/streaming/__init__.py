"""Queue-driven jobs on Structured Streaming."""
