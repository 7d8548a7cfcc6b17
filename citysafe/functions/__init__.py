"""Column expressions: distance, borough keys, ring text and strict numbers."""
