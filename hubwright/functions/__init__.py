"""Column expressions that use only Spark built-in functions and accept columns or column names."""
