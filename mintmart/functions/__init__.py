"""Column expressions for JSON, type conversion, time periods and strings."""
