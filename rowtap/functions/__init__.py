"""Column expressions: row kinds, text rendering and option parsing."""
