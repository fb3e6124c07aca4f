"""Column expressions: payload bytes, JSON records and CSV lines."""
