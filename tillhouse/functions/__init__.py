"""Column expressions for text, numbers, dates and keys, composed of Spark's built-in functions."""
