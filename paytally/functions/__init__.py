"""Column expressions for decimal arithmetic, naive timestamps and strict text and JSON parsing."""
