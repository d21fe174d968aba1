"""Column expressions: text, numbers, CSV, JSON, geometry and vectors."""
