"""Structured Streaming versions of preparation, counting and scoring."""
