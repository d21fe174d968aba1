"""Domain-independent distributed operators."""
