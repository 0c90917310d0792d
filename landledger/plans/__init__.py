"""Batch jobs that keep a store and its dashboard files up to date."""
