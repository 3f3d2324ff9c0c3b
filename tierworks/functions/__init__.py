"""Column expressions for date arithmetic and strict JSON parsing, based on Spark's built-in functions."""
