"""Structured Streaming jobs with checkpointed progress and retry-safe sinks."""
