"""Column expressions that implement the shop's business rules."""
