"""Column expressions: every function here takes and returns ``Column`` objects."""
