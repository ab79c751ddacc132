"""Column expressions: code books, validity rules and vertex ids."""
