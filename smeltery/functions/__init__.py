"""Column expressions for cleansing and row-level validation, using only Spark built-ins."""
