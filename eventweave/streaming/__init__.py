"""Structured Streaming jobs: the drop area to the message log, and the log to tables."""
