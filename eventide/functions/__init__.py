"""Column expressions shared by the operators: unit conversions, shards, text forms."""

__all__ = [
]
