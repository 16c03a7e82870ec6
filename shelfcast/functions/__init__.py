"""Column expressions: text clean-up, numeric rules and exact ordering."""
