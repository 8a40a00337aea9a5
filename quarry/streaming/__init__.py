"""Structured Streaming operators: file sources, running state, per-batch sinks."""
