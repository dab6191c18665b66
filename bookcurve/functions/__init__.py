"""Column helpers and order statistics."""
