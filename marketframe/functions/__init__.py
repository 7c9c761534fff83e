"""Column expressions and venue constants."""
