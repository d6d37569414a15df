"""Column expressions for raw input values. All use built-in Spark functions and none raises on malformed input."""
