"""Column expressions: period labels, text cleanup and number parsing."""
