"""Column expressions for parsing text lines, using only Spark built-in functions."""
