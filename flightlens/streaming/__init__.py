"""Structured Streaming: topic readers, scoring and idempotent sinks."""
