"""Models trained on historical land clearing data."""
