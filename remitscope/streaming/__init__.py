"""Structured Streaming jobs that keep run-partitioned tables current."""
