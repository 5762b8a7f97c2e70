"""Column expressions, plus row-level helpers for operations that have no Spark built-in."""
