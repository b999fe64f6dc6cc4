"""Column expressions: time arithmetic, strict field parsing and scoring."""
