"""Column expressions, and helpers that convert array columns to matrices within a task."""
