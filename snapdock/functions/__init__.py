"""Column expressions and helpers for types, JSON parsing, string casts, table names and UTC time."""
