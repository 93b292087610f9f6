"""Column expressions for text, numbers and dates, using only Spark built-in functions."""
