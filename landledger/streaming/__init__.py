"""Structured Streaming versions of the jobs, for file-based sources."""
