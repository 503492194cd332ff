"""Resumable Structured Streaming versions of the load and sync jobs."""
