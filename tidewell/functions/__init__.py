"""Column expressions: numeric guards and calendar functions."""
