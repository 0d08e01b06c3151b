"""Structured Streaming jobs over arriving interaction files, and the batch incremental loader."""
