"""Checkpointed Structured Streaming jobs with exactly-once writes between tables."""
