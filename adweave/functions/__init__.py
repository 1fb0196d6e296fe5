"""Column expression helpers composed from Spark's built-in functions."""
