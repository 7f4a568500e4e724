"""Column expressions for JSON, numbers, timestamps and trade fields."""
