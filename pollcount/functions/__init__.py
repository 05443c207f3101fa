"""Column expressions shared by the results."""
