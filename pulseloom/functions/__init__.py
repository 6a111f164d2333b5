"""Column functions for payload serialization, timestamps, signal validation and transforms."""
