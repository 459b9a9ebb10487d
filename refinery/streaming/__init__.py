"""Structured Streaming versions of the load jobs, applying the same rules as the batch versions."""
