"""Structured Streaming support for operators: triggers, checkpoints, watermarks and state across micro-batches."""
