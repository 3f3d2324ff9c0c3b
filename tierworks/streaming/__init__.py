"""Structured Streaming jobs that incrementally update gold tables from silver in micro-batches."""
