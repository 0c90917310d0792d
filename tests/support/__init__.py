"""Synthetic tables and naive reference implementations for computing expected test results."""
