"""Column expressions: vector arithmetic and time-key shifting."""
