"""Column expressions for time arithmetic, event predicates and record formatting."""
