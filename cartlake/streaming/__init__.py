"""Structured Streaming jobs that keep the lake's tables up to date with exactly-once semantics."""
