"""Structured Streaming versions of the incremental booking and loader jobs."""
