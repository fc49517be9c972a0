"""Column expressions for scalar transformations."""
