"""Column expressions, and the small NumPy helpers that tasks call."""
